"""Jobs that read and update the versioned quad store. Updates run on a copy of the store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, count, lit, to_date, trunc

from graphlift.functions.iris import expand_prefix, is_http_iri
from graphlift.functions.sql_functions import register_functions
from graphlift.operators import calls, dictionary, history
from graphlift.operators.frames import broadcast_if_small, create_local_df, union_all
from graphlift.operators.ontology import derive_ontology
from graphlift.plans import store as jobs
from graphlift.queries.datasets import NAMESPACES, SHOP, shop, copy_store, table
from graphlift.storage.outputs import publish, write_table
from graphlift.storage.scratch import create_scratch_folder
from graphlift.vocabulary import INSTANCE_GRAPH

EARLIER_VERSION = 100
LATER_VERSION = 150
COMPACTION_HORIZON = 150
STAGING_GRAPH = "staging"

RENDERED_STATEMENTS_SQL = """
WITH links AS (
    SELECT graph_id, sub, pred, iri_term(repair_namespace(uri)) AS o_term, lastver
    FROM uri_quads JOIN uris ON id = obj
),
literals AS (
    SELECT graph_id, sub, pred,
           CASE kind
               WHEN 'text' THEN literal_term(strip_stray_escapes(val_text), NULL, lang)
               WHEN 'literal' THEN literal_term(strip_stray_escapes(val_text), NULL, NULL)
               WHEN 'int' THEN literal_term(integer_text(val_int), 'xsd:integer', NULL)
               WHEN 'date' THEN literal_term(datetime_text(val_ts), 'xsd:dateTime', NULL)
           END AS o_term,
           lastver
    FROM current_quads WHERE kind != 'uri'
),
statements AS (
    SELECT graph_id, iri_term(repair_namespace(uri)) AS s_term, p_term, o_term, lastver
    FROM (FROM links UNION ALL SELECT * FROM literals WHERE o_term IS NOT NULL)
    JOIN uris ON id = sub
    JOIN (SELECT id AS pred, iri_term(repair_namespace(uri)) AS p_term FROM predicates) USING (pred)
),
merged AS (
    SELECT graph_id, s_term, p_term, o_term, max(lastver) AS lastver FROM statements GROUP BY ALL
)
SELECT uri AS graph_name, s_term, p_term, o_term, p_label,
       startswith(o_term, '<') AND is_http_iri(substr(o_term, 2)) AS is_http, lastver
FROM merged JOIN graphs ON id = graph_id
LEFT JOIN (SELECT iri_term(s) AS p_term, o AS p_label FROM ontology WHERE p = 'rdfs:label')
USING (p_term)
"""


def _read_quad_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "quad_log")


def current_quads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current statements and register a view per kind, such as ``text_quads``."""
    log = _read_quad_log(spark, data_dir)
    history.create_views(log)
    return history.visible(log)


def decode_current_quads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current IRI-valued statements with all four ids decoded."""
    null_literal_columns = dict.fromkeys(
        ("val_text", "val_int", "val_ts", "lang"), lit(None)
    )
    links = _read_quad_log(spark, data_dir).filter(
        (col("kind") == "uri") & col("obj").isNotNull()
    )
    snapshot = dictionary.decode_snapshot(
        links.withColumns(null_literal_columns), table(spark, data_dir, "uris")
    )
    return snapshot.select("sub", "pred", "obj", "graph_name")


def query_store_in_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, render and label the current statements using SQL on the store's views."""
    copy_store(spark, data_dir).create_views()
    register_functions(spark, NAMESPACES)
    catalog = table(spark, data_dir, "db_catalog").filter(col("db_name") == SHOP)
    broadcast_if_small(derive_ontology(catalog)).createOrReplaceTempView("ontology")
    return spark.sql(RENDERED_STATEMENTS_SQL)


def last_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store's latest and next version numbers."""
    return history.last_version(_read_quad_log(spark, data_dir))


def graph_as_of_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a decoded snapshot of all graphs as of an earlier version."""
    uris = table(spark, data_dir, "uris")
    return dictionary.decode_snapshot(
        _read_quad_log(spark, data_dir), uris, EARLIER_VERSION
    )


def diff_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net additions and removals between two versions."""
    return history.diff(_read_quad_log(spark, data_dir), EARLIER_VERSION, LATER_VERSION)


def statement_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version intervals in which each statement was valid."""
    return history.compute_validity_intervals(_read_quad_log(spark, data_dir))


def version_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logged and effective change counts and the resulting size per graph and version."""
    return history.compute_growth_stats(_read_quad_log(spark, data_dir))


def audit_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids missing from the dictionary and entries that no current statement uses."""
    return history.audit_dictionary(
        _read_quad_log(spark, data_dir), table(spark, data_dir, "uris")
    )


def reject_invalid_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write out invalid changes and return each one's rejection reason and delivery count."""
    invalid_changes = calls.with_rejection_reason(
        table(spark, data_dir, "quad_changes")
    ).dropna(subset="reason")
    rejections = invalid_changes.groupBy(invalid_changes.columns).agg(
        count("*").alias("deliveries")
    )
    with publish(spark, create_scratch_folder(spark)) as run:
        return write_table(rejections, run).select("change_id", "reason", "deliveries")


def register_uris(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the IRIs of pending inserts and return the dictionary with an ``is_new`` flag."""
    store = copy_store(spark, data_dir)
    existing_entries = store.uris.withColumn("is_new", lit(False))
    with store.transaction():
        entries = store.register(
            calls.extract_inserted_iris(table(spark, data_dir, "quad_changes"))
        )
    return existing_entries.unionByName(entries.filter("is_new")).select(
        "uri", "id", "is_new"
    )


def register_uris_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the dictionary and register the IRIs of pending inserts in small weekly batches.

    Returns each new IRI with the ``week`` it first appeared. Changes without a timestamp are
    processed last.
    """
    store = copy_store(spark, data_dir)
    week = trunc(to_date("sent_at"), "week")
    jobs.index_dictionary(store)
    pending_changes = table(spark, data_dir, "quad_changes").withColumn("week", week)
    new_uri_dfs = [create_local_df(spark, [], "uri string, week date")]
    for (batch_week,) in (
        pending_changes.select("week")
        .distinct()
        .orderBy(asc_nulls_last("week"))
        .collect()
    ):
        with store.transaction():
            entries = store.register(
                calls.extract_inserted_iris(
                    pending_changes.filter(week.eqNullSafe(batch_week))
                )
            )
        new_uri_dfs.append(
            entries.filter("is_new").select("uri", lit(batch_week).alias("week"))
        )
    return union_all(new_uri_dfs)


def apply_change_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply pending changes in order and return the appended log rows, decoded."""
    store = copy_store(spark, data_dir)
    pending_changes = table(spark, data_dir, "quad_changes")
    return store.readable(jobs.apply_calls(store, pending_changes, batch_id="pending"))


def commit_graph_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit the depot graphs as a new version and return the appended log rows, decoded."""
    store = copy_store(spark, data_dir)
    triples = table(spark, data_dir, "graph_triples", spread=True)
    return store.readable(jobs.commit_graphs(store, triples, batch_id="depot")).drop(
        "added"
    )


def load_database_into_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the shop database as a new version and return the appended log rows, decoded."""
    store = copy_store(spark, data_dir)
    appended_rows = jobs.load_database(
        store, shop(spark, data_dir, spread=True), batch_id=SHOP
    )
    return store.readable(appended_rows).drop("added")


def sync_database_to_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the previously loaded shop data with its source and return the decoded changes."""
    store = copy_store(spark, data_dir)
    appended_rows = jobs.sync_database(store, shop(spark, data_dir, spread=True))
    return store.readable(appended_rows).select(
        *history.CONTENT_COLUMNS, "added", "version_no"
    )


def upsert_staging_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staging graph into the instance graph and return the appended log rows."""
    appended_rows = jobs.upsert_graph(
        copy_store(spark, data_dir), STAGING_GRAPH, INSTANCE_GRAPH
    )
    return appended_rows.select(*history.STATEMENT_KEY, "added", "version_no")


def retract_superseded_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retract literals superseded by a newer value and return the retractions."""
    return jobs.retract_superseded(copy_store(spark, data_dir))


def rollback_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back the instance graph's latest version and return the affected statements."""
    store = copy_store(spark, data_dir)
    latest_version = (
        history.last_version(store.log.filter(store.in_graph(INSTANCE_GRAPH)))
        .first()
        .lastver
    )
    return jobs.roll_back(store, INSTANCE_GRAPH, latest_version)


def compact_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the log by discarding old history and return the new log."""
    return jobs.compact_log(copy_store(spark, data_dir), COMPACTION_HORIZON)


def export_store_nquads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the current snapshot as N-Quads, one folder per graph, and return the lines."""
    return jobs.export_nquads(
        copy_store(spark, data_dir), create_scratch_folder(spark), NAMESPACES
    )


def expand_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dictionary with the shop's prefixes expanded; ``is_http`` flags HTTP(S) IRIs."""
    shop_namespaces = {prefix: NAMESPACES[prefix] for prefix in ("i", "db", "d")}
    uris = table(spark, data_dir, "uris").withColumn(
        "expanded", expand_prefix(col("uri"), shop_namespaces)
    )
    return uris.withColumn("is_http", is_http_iri(col("expanded")))
