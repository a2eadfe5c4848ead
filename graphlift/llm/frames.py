"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    broadcast,
    col,
    count,
    desc,
    explode,
    get,
    lead,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_count,
    row_number,
    spark_partition_id,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from graphlift.operators.frames import BROADCAST_ROWS, constant_array
from graphlift.storage.scratch import ScratchTable, materialize

TASK_TEXT_BYTES = 8 << 20

_RANGES_PER_TASK = 16


def let_bind(value: Column, function: Callable[[Column], Column]) -> Column:
    """Apply ``function`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return get(transform(array(value), lambda x: function(x)), 0)


def run_starts(values: Column) -> Column:
    """Return the zero-based start index of each run of equal values in an array."""

    def get_index_if_changed(value: Column, idx: Column) -> Column:
        return when(~value.eqNullSafe(get(values, idx - 1)), idx)

    return array_compact(transform(values, get_index_if_changed))


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace. Returns 0 for null."""
    return zeroifnull(regexp_count(text, lit(r"[^\x20\x09-\x0D]+"))).cast("long")


def materialize_lookup_table(
    df: DataFrame, broadcast_rows: int = BROADCAST_ROWS
) -> DataFrame:
    """Materialize a narrow DataFrame, hinting a broadcast join for up to ``broadcast_rows`` rows."""
    table = ScratchTable()
    materialized = table.save(df, rows_written=count(lit(1)))
    return (
        broadcast(materialized)
        if table.metrics["rows_written"] <= broadcast_rows
        else materialized
    )


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join on ``keys`` using null-safe equality."""
    aliases = {name: f"other_{name}" for name in keys}
    conditions = [col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, "left").drop(
        *aliases.values()
    )


def rank_within(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str]
) -> DataFrame:
    """Add a zero-based ``rank`` within each group. ``order_cols`` must define a total order.

    Rows are sorted in evenly sized range partitions, so a large group spans many tasks. The
    cumulative sum then needs only one count per group and partition.
    """
    sorted_df = df.repartitionByRange(*group_cols, *order_cols).sortWithinPartitions(
        *group_cols, *order_cols
    )
    indexed = materialize(
        sorted_df.withColumns(
            {"piece": spark_partition_id(), "at": monotonically_increasing_id()}
        )
    )
    partition_stats = indexed.groupBy(*group_cols, "piece").agg(
        count("at").alias("n"), F.min("at").alias("at")
    )
    running_count = F.sum("n").over(
        Window.partitionBy(*group_cols or [lit(0)]).orderBy("piece")
    )
    offsets = partition_stats.select(
        *group_cols, "piece", (running_count - col("n") - col("at")).alias("shift")
    )
    with_offsets = join_null_safe(indexed, materialize(offsets), [*group_cols, "piece"])
    return with_offsets.select(*df.columns, (col("at") + col("shift")).alias("rank"))


def partition_by_id_range(
    docs: DataFrame, task_bytes: int = TASK_TEXT_BYTES
) -> DataFrame:
    """Repartition ``doc_id`` and ``text`` rows once so that :func:`lead_in_range` needs no shuffle.

    Each row gets an id ``range`` and a row number, ``place``, within it. Rows are ordered by
    descending id, nulls last, and then by text, wrapping around from the last row to the first.
    Each range ends with copies of the next range's boundary rows, flagged as ``guest``. A task gets
    about ``task_bytes`` of text. Only the range boundary ids are collected to the driver.
    """
    aggregates = count("doc_id"), F.max("doc_id"), F.sum(octet_length("text"))
    n_docs, max_id, total_bytes = docs.agg(*map(zeroifnull, aggregates)).first()
    n_tasks = max(
        docs.sparkSession.sparkContext.defaultParallelism,
        ceil(total_bytes / task_bytes),
    )
    fraction = min(1 / _RANGES_PER_TASK, _RANGES_PER_TASK * n_tasks / max(1, n_docs))
    sampled_ids = docs.select("doc_id").dropna().sample(fraction, seed=0)
    upper_bounds = sorted({max_id, *(row.doc_id for row in sampled_ids.collect())})
    bounds_col = constant_array(upper_bounds, "bigint")

    def binary_search_step(low: Column, step: Column) -> Column:
        is_lower = get(bounds_col, low + step - 1) < col("doc_id")
        return when(is_lower, low + step).otherwise(low)

    steps = lit(
        [1 << power for power in reversed(range(len(upper_bounds).bit_length()))]
    )
    with_range = docs.withColumn("home", aggregate(steps, lit(0), binary_search_step))
    is_boundary = get(bounds_col, col("home")) == col("doc_id") if n_docs else lit(True)
    replica_flags = when(is_boundary, lit([False, True])).otherwise(lit([False]))
    replicated = with_range.withColumn("guest", explode(replica_flags))
    target_range = (col("home") + col("guest").cast("int")) % len(upper_bounds)
    assigned = replicated.select("doc_id", "text", "guest", target_range.alias("range"))
    window_spec = Window.partitionBy("range").orderBy("guest", desc("doc_id"), "text")
    return assigned.repartitionById(n_tasks, "range").withColumn(
        "place", row_number().over(window_spec)
    )


def lead_in_range(column: str) -> Column:
    """Return a column's value in the next row of the :func:`partition_by_id_range` output.

    Only ``guest`` rows can lack a next row.
    """
    return lead(column).over(Window.partitionBy("range").orderBy("place"))


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for up to ``max_rows`` documents, sampled by hash.

    Null ids, null labels and documents with conflicting labels are ignored. Rows with the same id
    are deduplicated by keeping the greatest text.
    """
    label = col(label_col).cast("int")
    valid_labels = labels.filter(col("doc_id").isNotNull() & label.isin(0, 1))
    label_bounds = valid_labels.groupBy("doc_id").agg(
        F.min(label).alias("label"), F.max(label).alias("top")
    )
    sampled = (
        label_bounds.filter("label = top")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    examples = docs.select("doc_id", "text").join(broadcast(sampled), "doc_id")
    return examples.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
