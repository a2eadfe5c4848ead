"""Query current and historical state from a log of assertions and retractions.

A statement is a log row without ``version_no`` and ``added``. Its value is part of its key, so a
new value does not overwrite an old one. A statement is visible if its latest assertion has a higher
version than its latest retraction; the retraction wins a tie. Most operations are one aggregation
on the full statement key, which partitions evenly even when subjects or graphs are skewed.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_and,
    col,
    count,
    count_if,
    explode,
    lag,
    lead,
    lit,
    struct,
    when,
    zeroifnull,
)

from graphlift.operators.frames import join_skewed, filter_by_batch_keys, union_all

# The value columns used by each statement kind.
KIND_COLUMNS = {
    "uri": ("obj",),
    "text": ("val_text", "lang"),
    "int": ("val_int",),
    "date": ("val_ts",),
    "literal": ("val_text",),
}
CONTENT_COLUMNS = (
    "sub",
    "pred",
    "kind",
    "obj",
    "val_text",
    "val_int",
    "val_ts",
    "lang",
)
STATEMENT_KEY = (*CONTENT_COLUMNS, "graph_id")
LOG_COLUMNS = (*STATEMENT_KEY, "version_no", "added")
LOG_SCHEMA = """
    sub bigint, pred bigint, kind string, obj bigint, val_text string, val_int bigint,
    val_ts timestamp_ntz, lang string, graph_id bigint, version_no int, added boolean
"""


def visible_version(last_asserted: Column, last_retracted: Column) -> Column:
    """Return the version of a statement's latest assertion if it is visible, otherwise null."""
    return when(
        last_retracted.isNull() | (last_asserted > last_retracted), last_asserted
    )


def _last_visible_version(row_filter: Column | bool = True) -> Column:
    added = col("added")
    version = col("version_no")
    last_asserted = F.max(when(added & row_filter, version))
    return visible_version(last_asserted, F.max(when(~added & row_filter, version)))


def _as_log_rows(
    statements: DataFrame, added: Column | bool, version: Column | int
) -> DataFrame:
    return statements.withColumns({"added": lit(added), "version_no": lit(version)})


def last_version(log: DataFrame) -> DataFrame:
    """Return one row with the highest version ``lastver`` (0 if empty) and the ``next_version``."""
    max_version = zeroifnull(F.max("version_no"))
    return log.agg(
        max_version.alias("lastver"),
        (max_version.cast("bigint") + 1).alias("next_version"),
    )


def visible(log: DataFrame, as_of: int | None = None) -> DataFrame:
    """Return the visible statements, each with its latest assertion version as ``lastver``."""
    if as_of is not None:
        log = log.filter(col("version_no") <= as_of)
    return (
        log.groupBy(*STATEMENT_KEY)
        .agg(_last_visible_version().alias("lastver"))
        .dropna(subset="lastver")
    )


def create_views(log: DataFrame, prefix: str = "") -> None:
    """Register the ``last_version``, ``current_quads`` and per-kind ``<kind>_quads`` temp views."""
    current_quads = visible(log)
    current_quads.createOrReplaceTempView(f"{prefix}current_quads")
    for kind, value_columns in KIND_COLUMNS.items():
        kind_quads = current_quads.filter(col("kind") == kind)
        view = kind_quads.select("sub", "pred", *value_columns, "graph_id", "lastver")
        view.createOrReplaceTempView(f"{prefix}{kind}_quads")
    last_version(log).createOrReplaceTempView(f"{prefix}last_version")


def diff(log: DataFrame, old_version: int, new_version: int) -> DataFrame:
    """Return statements visible in only one of two versions, labeled ``added`` or ``removed``."""
    version = col("version_no")
    in_old, in_new = (
        _last_visible_version(version <= as_of).isNotNull()
        for as_of in (old_version, new_version)
    )
    effect = when(in_new & ~in_old, "added").when(in_old & ~in_new, "removed")
    by_statement = log.filter(version <= max(old_version, new_version)).groupBy(
        *STATEMENT_KEY
    )
    return by_statement.agg(effect.alias("effect")).dropna(subset="effect")


def compare_logs(
    before: DataFrame, after: DataFrame, delete_condition: Column
) -> DataFrame:
    """Find and classify ``lastver`` changes caused by deleting rows matching ``delete_condition``."""
    combined = union_all(
        [before.withColumn("after", lit(False)), after.withColumn("after", lit(True))]
    )
    affected_rows = filter_by_batch_keys(
        combined, before.filter(delete_condition), ["sub", "pred"]
    )
    versions = affected_rows.groupBy(*STATEMENT_KEY).agg(
        _last_visible_version(~col("after")).alias("lastver_before"),
        _last_visible_version(col("after")).alias("lastver_after"),
    )
    old = col("lastver_before")
    new = col("lastver_after")
    effect = (
        when(old.isNull(), "reappeared")
        .when(new.isNull(), "vanished")
        .otherwise("rewound")
    )
    return versions.filter(~old.eqNullSafe(new)).withColumn("effect", effect)


def _compute_state_transitions(log: DataFrame) -> DataFrame:
    """Compute row counts, visibility (``holds``) and a ``changed`` flag per statement and version."""
    states = log.groupBy(*STATEMENT_KEY, "version_no").agg(
        count_if("added").alias("assertions"),
        count_if(~col("added")).alias("retractions"),
        bool_and("added").alias("holds"),
    )
    return states.withColumn(
        "changed",
        col("holds") != lag("holds", 1, False).over(_statement_history_window()),
    )


def _statement_history_window() -> WindowSpec:
    return Window.partitionBy(*STATEMENT_KEY).orderBy("version_no")


def compute_validity_intervals(log: DataFrame) -> DataFrame:
    """Return the version intervals ``[valid_from, valid_to)`` in which each statement is visible."""
    changes = _compute_state_transitions(log).filter("changed")
    intervals = changes.withColumn(
        "valid_to", lead("version_no").over(_statement_history_window())
    ).filter("holds")
    return intervals.select(
        *STATEMENT_KEY, col("version_no").alias("valid_from"), "valid_to"
    )


def compute_growth_stats(log: DataFrame) -> DataFrame:
    """Count log rows, visibility changes and visible statements per graph and version."""
    has_changed = col("changed")
    is_visible = col("holds")
    commit_stats = (
        _compute_state_transitions(log)
        .groupBy("graph_id", "version_no")
        .agg(
            F.sum("assertions").alias("assertions"),
            F.sum("retractions").alias("retractions"),
            count_if(has_changed & is_visible).alias("appeared"),
            count_if(has_changed & ~is_visible).alias("vanished"),
        )
    )
    cumulative_window = Window.partitionBy("graph_id").orderBy("version_no")
    return commit_stats.withColumn(
        "visible", F.sum(col("appeared") - col("vanished")).over(cumulative_window)
    )


def compact(log: DataFrame, horizon: int) -> DataFrame:
    """Compact the log to the rows needed to reconstruct every version from ``horizon`` onward."""
    snapshot_rows = _as_log_rows(visible(log, horizon), True, col("lastver"))
    return log.filter(col("version_no") > horizon).unionByName(
        snapshot_rows.drop("lastver")
    )


def find_superseded_values(log: DataFrame) -> DataFrame:
    """Find visible literals with a newer value for the same graph, subject, predicate and language.

    ``superseded_at`` is the version of the latest value. Values tied for latest are not superseded.
    """
    group_key = struct("graph_id", "sub", "pred", "lang")
    literals = visible(log.filter(col("kind") != "uri")).withColumn("slot", group_key)
    latest_version = F.max("lastver")
    multi_version_keys = (
        literals.groupBy("slot")
        .agg(
            when(latest_version > F.min("lastver"), latest_version).alias(
                "superseded_at"
            )
        )
        .dropna()
    )
    is_superseded = col("lastver") < col("superseded_at")
    return (
        join_skewed(literals, multi_version_keys, "slot")
        .filter(is_superseded)
        .drop("slot")
    )


def build_upsert_rows(
    log: DataFrame, source_id: int, target_id: int, version: int
) -> DataFrame:
    """Build log rows that upsert the source graph into the target by subject and predicate."""
    graph_id = col("graph_id")
    in_source = col("wanted")
    in_target = col("held")
    staged = visible(log.filter(graph_id == source_id))
    candidates = filter_by_batch_keys(
        log.filter(graph_id.isin(source_id, target_id)), staged, ["sub", "pred"]
    )
    states = candidates.groupBy(*CONTENT_COLUMNS).agg(
        _last_visible_version(graph_id == source_id).isNotNull().alias("wanted"),
        _last_visible_version(graph_id == target_id).isNotNull().alias("held"),
    )
    changes = states.filter(in_source != in_target).withColumn(
        "graph_id", lit(target_id).cast("bigint")
    )
    return _as_log_rows(changes, in_source, version).select(*LOG_COLUMNS)


def audit_dictionary(log: DataFrame, uris: DataFrame) -> DataFrame:
    """Report ids that are ``missing`` from the dictionary, ``unused`` or ``history_only``."""
    statements = log.groupBy(*STATEMENT_KEY).agg(
        count("*").alias("log_rows"),
        _last_visible_version().isNotNull().alias("current"),
    )
    ids = explode(array_distinct(array("sub", "pred", "obj", "graph_id")))
    id_usage = (
        statements.select(ids.alias("id"), "log_rows", "current")
        .dropna()
        .groupBy("id")
        .agg(F.sum("log_rows").alias("log_rows"), F.max("current").alias("current"))
    )
    finding = (
        when(col("uri").isNull(), "missing")
        .when(col("log_rows").isNull(), "unused")
        .when(~col("current"), "history_only")
    )
    return (
        id_usage.join(uris, "id", "full")
        .select(
            "id",
            finding.alias("finding"),
            "uri",
            zeroifnull("log_rows").alias("log_rows"),
        )
        .dropna(subset="finding")
    )
