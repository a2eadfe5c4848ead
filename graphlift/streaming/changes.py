"""Streaming jobs that process insert and delete calls on the quad store.

Calls may arrive arbitrarily late, out of order and more than once, so no watermarks are used.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    day,
    hour,
    lit,
    make_timestamp_ntz,
    month,
    struct,
    when,
    year,
)
from pyspark.sql.streaming import StreamingQuery

from graphlift.concurrency import run_concurrently
from graphlift.operators import calls, dictionary, history
from graphlift.operators.frames import union_all
from graphlift.sources.quad_store import QuadStore
from graphlift.storage.bucketed import BucketedSet
from graphlift.storage.scratch import ScratchTable, materialize
from graphlift.storage.table_set import TableSet, TableSpec
from graphlift.streaming.runner import (
    save_pending_rows,
    start_transactional_stream,
    union_pending_rows,
)

_LINK_COLUMNS = ("sub", "pred", "obj", "graph_name")


def apply_change_stream(
    stream: DataFrame, store: QuadStore, interval: str | None = None
) -> StreamingQuery:
    """Append a stream of calls to the store, deduplicated by ``change_id``.

    A delete that references an unknown IRI stays pending in the store until an insert registers it.
    """

    def apply_batch(batch: DataFrame) -> None:
        # Rebalance: even a small batch arrives as one file per state store partition.
        batch_with_pending = union_pending_rows(store, batch).hint("rebalance")
        validated = materialize(calls.with_rejection_reason(batch_with_pending))
        raw_delete = when(col("op") == "delete", struct(batch_with_pending.columns))
        changes = calls.to_changes(
            validated.withColumn("call", raw_delete), "change_id", "call"
        )
        is_known, scratch = col("known"), ScratchTable()
        encoded = scratch.save(
            dictionary.encode(changes, store.register(calls.extract_iris(changes))),
            released=collect_set(when(is_known, col("call.since"))),
        )
        resolved = encoded.filter(is_known)
        pending = encoded.filter(~is_known).select("call.*")
        run_concurrently(
            store.spark,
            lambda: store.append_unlogged(resolved),
            lambda: store.append("applied", resolved),
            lambda: save_pending_rows(store, pending, scratch.metrics["released"]),
            lambda: store.quarantine(validated),
        )

    deduplicated = stream.dropDuplicates(["change_id"])
    return start_transactional_stream(
        deduplicated, store, "calls", apply_batch, interval
    )


def get_change_outcomes(store: QuadStore) -> DataFrame:
    """Return each call's outcome: ``asserted``, ``retracted``, ``rejected`` or ``pending``."""
    outcomes = {
        "applied": when(col("added"), "asserted").otherwise("retracted"),
        "rejected": lit("rejected"),
        "waiting": lit("pending"),
    }
    return union_all(
        store.read(table).select("change_id", outcome.alias("outcome"), "version_no")
        for table, outcome in outcomes.items()
    )


class CurrentLinks(TableSet):
    """The decoded links of all graphs, maintained incrementally from a stream of calls.

    Each link stores its maximum asserted and retracted versions, so updates are order-independent
    and idempotent, and a late-arriving assertion cannot undo a newer retraction. A batch writes
    only the links whose versions increase.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int | None = None):
        schema = """
            sub string, pred string, obj string, graph_name string, asserted int, retracted int
        """
        super().__init__(spark, folder, {})
        version_columns = ("asserted", "retracted")
        self.links = BucketedSet(
            spark, f"{folder}/links", schema, buckets, greatest=version_columns
        )

    def start_from(self, store: QuadStore) -> None:
        """Bootstrap the table from a store's link history, unless it is already initialized."""
        with self.transaction():
            if self.is_new:
                link_log = store.log.filter(
                    (col("kind") == "uri") & col("obj").isNotNull()
                )
                self._upsert(store.readable(link_log))
                self.marks["started"] = 1

    def follow(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start a query that upserts valid link calls, whether or not their IRIs are registered."""
        changes = calls.to_changes(
            calls.with_rejection_reason(stream.filter(col("kind") == "uri"))
        )
        return start_transactional_stream(
            changes, self, "links", self._upsert, interval
        )

    def visible(self) -> DataFrame:
        """Return the currently asserted links, with the latest asserting version as ``lastver``."""
        lastver = history.visible_version(col("asserted"), col("retracted"))
        return (
            self.links.read()
            .select(*_LINK_COLUMNS, lastver.alias("lastver"))
            .dropna(subset="lastver")
        )

    def _upsert(self, changes: DataFrame) -> None:
        added = col("added")
        version = col("version_no")
        version_columns = {
            "asserted": when(added, version),
            "retracted": when(~added, version),
        }
        self.links.add(changes.withColumns(version_columns))


def _aggregate_hourly_totals(rates: DataFrame) -> DataFrame:
    return rates.groupBy("graph_name", "hour_start").agg(
        F.sum("inserts").alias("inserts"),
        F.sum("deletes").alias("deletes"),
        F.max("highest_version").alias("highest_version"),
    )


class ChangeRates(TableSet):
    """Maintains the ``hourly`` table of insert and delete counts per graph and hour."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = """
            graph_name string, hour_start timestamp_ntz,
            inserts bigint, deletes bigint, highest_version int
        """
        partitions = {"month": "year(hour_start) * 100 + month(hour_start)"}
        super().__init__(spark, folder, {"hourly": TableSpec(schema, partitions)})

    def follow(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Count each ``change_id`` once in its event-time hour, however late it arrives."""
        op, sent_at = col("op"), col("sent_at")
        # Avoid date_trunc: it converts through the session time zone, which may have a DST gap.
        hour_parts = (extract(sent_at) for extract in (year, month, day, hour))
        increments = (
            stream.filter(op.isin("insert", "delete"))
            .dropna(subset=["graph_name", "sent_at"])
            .select(
                "change_id",
                "graph_name",
                make_timestamp_ntz(*hour_parts, lit(0), lit(0)).alias("hour_start"),
                (op == "insert").cast("bigint").alias("inserts"),
                (op == "delete").cast("bigint").alias("deletes"),
                col("version_no").alias("highest_version"),
            )
            .dropDuplicates(["change_id"])
        )
        upsert_batch = partial(self.upsert, "hourly", merge=_aggregate_hourly_totals)
        return start_transactional_stream(
            increments, self, "rates", upsert_batch, interval
        )
