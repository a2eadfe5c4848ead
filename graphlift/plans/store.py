"""Batch jobs for the quad store.

Each job is an atomic, idempotent transaction: an interrupted job commits fully or not at all, and
rerunning it produces the same store. Jobs that append to the log return the appended rows.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, col, lit, struct, when

from graphlift.concurrency import run_concurrently
from graphlift.functions.terms import format_iri
from graphlift.model import Database
from graphlift.operators import calls, dictionary, history
from graphlift.operators.frames import union_all
from graphlift.sources.files import safe_folder_name
from graphlift.sources.nquads import on_one_line, quad_line
from graphlift.sources.quad_store import QuadStore, repartition_log
from graphlift.storage.outputs import publish
from graphlift.storage.scratch import materialize
from graphlift.vocabulary import INSTANCE_GRAPH, RDF_TYPE


def _validate_and_register(
    store: QuadStore, requests: DataFrame, *extra_columns: str
) -> tuple[DataFrame, DataFrame]:
    """Quarantine invalid calls, register inserted IRIs, and return the changes and dictionary entries."""
    validated = materialize(calls.with_rejection_reason(requests))
    changes = calls.to_changes(validated, *extra_columns)
    entries, _ = run_concurrently(
        store.spark,
        lambda: store.register(calls.extract_iris(changes)),
        lambda: store.quarantine(validated),
    )
    return changes, entries


def _encode_changes(changes: DataFrame, entries: DataFrame) -> DataFrame:
    return (
        dictionary.encode(changes, entries).filter("known").select(*history.LOG_COLUMNS)
    )


def _run_idempotent(
    store: QuadStore, batch_id: str, job: Callable[[], DataFrame]
) -> DataFrame:
    commit_marker = f"done:{batch_id}"
    with store.transaction():
        if commit_marker in store.marks:
            return store.log.limit(0)
        store.marks[commit_marker] = 1
        return job()


def apply_calls(store: QuadStore, requests: DataFrame, batch_id: str) -> DataFrame:
    """Apply inserts and deletes, each at its own version, as if sequentially in ``change_id`` order.

    An insert registers its IRIs. A delete registers nothing, and is a no-op if any of its IRIs is
    not yet registered at that point. Malformed calls go to the store's ``rejected`` table.

    ``batch_id`` is the idempotency key. Committed batches are skipped, so it is safe to retry a
    job whose outcome is unknown.
    """

    def job() -> DataFrame:
        changes, entries = _validate_and_register(store, requests, "change_id")
        effective_changes = calls.drop_premature_deletes(
            changes, entries.filter("is_new")
        )
        # Encoding reads its input several times, so materialize it to avoid recomputing the joins.
        return store.append_unlogged(
            _encode_changes(materialize(effective_changes), entries)
        )

    return _run_idempotent(store, batch_id, job)


def commit_graphs(store: QuadStore, triples: DataFrame, batch_id: str) -> DataFrame:
    """Insert each triple into its ``graph_name`` as the next version. Idempotent per ``batch_id``."""

    def job() -> DataFrame:
        inserts = calls.inserts_for_triples(triples, store.next_version())
        return store.append(
            "log", _encode_changes(*_validate_and_register(store, inserts)).distinct()
        )

    return _run_idempotent(store, batch_id, job)


def load_database(
    store: QuadStore,
    database: Database,
    batch_id: str,
    graph_name: str = INSTANCE_GRAPH,
    sparse: bool = False,
) -> DataFrame:
    """Load a database's full instance graph as the next version. Idempotent per ``batch_id``."""

    def job() -> DataFrame:
        inserts = calls.inserts_for_database(
            database, graph_name, store.next_version(), sparse
        )
        return store.append(
            "log", _encode_changes(*_validate_and_register(store, inserts))
        )

    return _run_idempotent(store, batch_id, job)


def _is_lifted_predicate(predicate: Column) -> Column:
    return (predicate == RDF_TYPE) | predicate.startswith("db:")


def sync_database(
    store: QuadStore,
    database: Database,
    graph_name: str = INSTANCE_GRAPH,
    sparse: bool = False,
) -> DataFrame:
    """Sync a graph with a database by logging only the diff as the next version.

    Statements whose predicates are not produced by a lift are left unchanged.
    """
    with store.transaction():
        version, in_graph = run_concurrently(
            store.spark, store.next_version, lambda: store.in_graph(graph_name)
        )
        inserts = calls.inserts_for_database(database, graph_name, version, sparse)
        validated = materialize(calls.with_rejection_reason(inserts))
        snapshot = dictionary.decode_snapshot(store.log.filter(in_graph), store.uris)
        retractions = snapshot.filter(_is_lifted_predicate(col("pred"))).select(
            *history.CONTENT_COLUMNS, lit(False).alias("added")
        )
        # Statements in both the source and the snapshot are asserted and retracted, so they cancel
        # out. Neither side has duplicates, so map-side aggregation would not help. A subject's
        # values stay co-located, so they compress well in every downstream step.
        diff = (
            union_all([calls.to_changes(validated), retractions])
            .repartition("sub", "obj")
            .groupBy(*history.CONTENT_COLUMNS)
            .agg(when(F.min("added") == F.max("added"), F.max("added")).alias("added"))
            .dropna(subset="added")
            .withColumns({"graph_name": lit(graph_name), "version_no": lit(version)})
        )
        changes, _ = run_concurrently(
            store.spark, lambda: materialize(diff), lambda: store.quarantine(validated)
        )
        return store.append(
            "log", _encode_changes(changes, store.register(calls.extract_iris(changes)))
        )


def upsert_graph(store: QuadStore, source: str, target: str) -> DataFrame:
    """Upsert the ``source`` graph into ``target``, keyed on subject and predicate."""
    with store.transaction():
        source_id, target_id, version = run_concurrently(
            store.spark,
            lambda: store.id_of(source),
            lambda: store.id_of(target),
            store.next_version,
        )
        if source_id is None or target_id is None:
            return store.log.limit(0)
        return store.append(
            "log", history.build_upsert_rows(store.log, source_id, target_id, version)
        )


def retract_superseded(store: QuadStore) -> DataFrame:
    """Retract literals superseded by a newer value, and return them with the reason."""
    with store.transaction():
        version = lit(store.next_version())
        superseded = materialize(
            history.find_superseded_values(store.log).withColumn("version_no", version)
        )
        store.append("log", superseded.withColumn("added", lit(False)))
    return superseded


def roll_back(store: QuadStore, graph_name: str, version: int) -> DataFrame:
    """Delete one version of a graph and return the affected statements.

    Its retractions are deleted too, so the statements they hid reappear. The dictionary is unchanged.
    """
    with store.transaction():
        previous_log = store.log
        graph_id = store.id_of(graph_name)
        if graph_id is not None:
            store.drop_partition("log", graph_id, version)
    in_graph = col("graph_id") == lit(graph_id)
    is_deleted = in_graph & (col("version_no") == version)
    return history.compare_logs(
        previous_log.filter(in_graph), store.log.filter(in_graph), is_deleted
    )


def compact_log(store: QuadStore, cutoff_version: int) -> DataFrame:
    """Compact the history before ``cutoff_version`` and return the new log, rewritten by partition."""
    with store.transaction():
        store.replace(
            "log", repartition_log(history.compact(store.log, cutoff_version))
        )
    return store.log


def index_dictionary(store: QuadStore) -> None:
    """Rewrite the dictionary sorted by IRI, preserving all IDs.

    This compacts small appended files and adds Bloom filters to files imported without them.
    """
    with store.transaction():
        store.replace(
            "uris", store.uris.repartitionByRange("uri").sortWithinPartitions("uri")
        )


def export_nquads(
    store: QuadStore, output: str, namespaces: Mapping[str, str]
) -> DataFrame:
    """Write the current snapshot to ``quads``, partitioned by graph, and return the N-Quads lines.

    Statements that cannot be serialized are listed in ``skipped``, with the reason.
    """
    statement = struct(*history.STATEMENT_KEY)
    snapshot = history.visible(store.log).withColumn("statement", statement)
    line = col("line_text")
    skip_reason = (
        when(~col("known"), "unknown_id")
        .when(~col("kind").isin(*history.KIND_COLUMNS), "unknown_kind")
        .when(line.isNull(), "null_value")
    )
    graph_iri = btrim(format_iri(col("graph_name"), namespaces), lit("<>"))
    serialized = materialize(
        dictionary.decode(snapshot, store.uris, store.log)
        .withColumn("line_text", quad_line(namespaces))
        .select(
            line,
            safe_folder_name(graph_iri).alias("graph"),
            skip_reason.alias("reason"),
            when(skip_reason.isNotNull(), col("statement")).alias("statement"),
        )
    )
    lines = serialized.filter(col("reason").isNull()).select(line, "graph").distinct()
    output_lines = lines.withColumn("line_text", on_one_line(line))
    skipped = serialized.dropna(subset="reason").select("statement.*", "reason")
    with publish(store.spark, output) as run_dir:
        run_concurrently(
            store.spark,
            lambda: output_lines.write.partitionBy("graph").text(f"{run_dir}/quads"),
            lambda: skipped.write.parquet(f"{run_dir}/skipped"),
        )
    return lines.select(line)
