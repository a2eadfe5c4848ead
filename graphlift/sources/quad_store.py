"""Versioned quad store: a dictionary and a change log, committed atomically as Parquet tables.

The log is partitioned by graph and version. Reads of one graph or an earlier version use partition
pruning, and dropping a version is a metadata-only operation. The dictionary has Bloom filters on
its IRIs, and the maximum id and version come from metadata, so the cost of a small batch does not
grow with the store.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, octet_length, zeroifnull

from graphlift.concurrency import run_concurrently
from graphlift.operators import dictionary, history
from graphlift.operators.calls import CALL_SCHEMA
from graphlift.operators.frames import (
    broadcast_if_small,
    filter_join_null_safe,
    filter_by_batch_keys,
)
from graphlift.storage.parquet_indexes import (
    bloom_filter_options,
    read_column_max,
    build_pushdown_in_filter,
)
from graphlift.storage.scratch import ScratchTable, materialize
from graphlift.storage.table_set import TableSet, TableSpec

# Maximum IRI count and total bytes for a batch to be looked up via the dictionary's Bloom filters.
PROBE_IRIS, PROBE_BYTES = 2_000, 1 << 20

_LOG_PARTITIONS = ("graph_id", "version_no")
_TABLES = {
    "uris": TableSpec(
        dictionary.URIS_SCHEMA, write_options=bloom_filter_options("uri")
    ),
    "log": TableSpec(history.LOG_SCHEMA, {name: name for name in _LOG_PARTITIONS}),
    # Quarantined calls and their rejection reasons.
    "rejected": TableSpec(f"{CALL_SCHEMA}, reason string"),
    # Streaming state: deletes pending until their IRIs are registered, and all applied calls.
    "waiting": TableSpec(f"{CALL_SCHEMA}, since int", {"since": "since"}),
    "applied": TableSpec("change_id bigint, version_no int, added boolean"),
}


class QuadStore(TableSet):
    """A folder-backed quad store, initially empty. Modify it inside :meth:`transaction`."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, _TABLES)

    @classmethod
    def copy_of(
        cls, spark: SparkSession, uris_path: str, log_path: str, folder: str
    ) -> QuadStore:
        """Create a shallow clone of existing tables in ``folder``, or reopen an existing clone.

        No data is copied: the clone references the source files, which a store never modifies.
        """
        store = cls(spark, folder)
        with store.transaction():
            if store.is_new:
                store.adopt("uris", uris_path)
                store.adopt("log", log_path)
        return store

    @property
    def uris(self) -> DataFrame:
        """The dictionary table, with columns ``id`` and ``uri``."""
        return self.read("uris")

    @property
    def log(self) -> DataFrame:
        """All assertions and retractions, with dictionary-encoded IRIs."""
        return self.read("log")

    def next_version(self) -> int:
        """Return the next version number.

        Versions written by this store come from partition paths, and those of adopted files from
        Parquet footers. Rows are scanned only if the latest adopted version was rolled back.
        """
        versions = _parse_partition_versions(self._segments.get("log", []))
        if adopted := self._adopted.get("log"):
            footer_max = read_column_max(
                self.spark, [adopted["path"]], "version_no int"
            )
            if footer_max is not None and footer_max > max(
                versions, default=footer_max - 1
            ):
                versions.add(
                    self._last_standing(
                        footer_max, _parse_partition_versions(adopted["dropped"])
                    )
                )
        return max(versions - {None}, default=0) + 1

    def highest_id(self) -> int:
        """Return the maximum dictionary id from the Parquet footers, with a lower bound of 0."""
        paths = [
            f"{self.folder}/{segment}" for segment in self._segments.get("uris", [])
        ]
        paths += (
            [self._adopted["uris"]["path"]]
            if "uris" in self._adopted and not paths
            else []
        )
        # Ids increase with every append, so the last segment contains the maximum.
        return max(read_column_max(self.spark, paths[-1:], "id bigint") or 0, 0)

    def id_of(self, uri: str) -> int | None:
        """Return the id of an IRI, or ``None`` if it is not registered."""
        entries = self.uris.filter(col("uri") == uri).collect()
        return entries[0].id if entries else None

    def in_graph(self, graph_name: str) -> Column:
        """Return a predicate matching a graph's log rows. An unknown graph matches no rows."""
        return col("graph_id") == lit(self.id_of(graph_name))

    def readable(self, df: DataFrame) -> DataFrame:
        """Decode ids to IRIs, dropping rows that contain an unknown id."""
        return dictionary.decode(df, self.uris).filter("known").drop("known")

    def create_views(self, prefix: str = "") -> None:
        """Register the temp views of :func:`history.create_views` over the current snapshot.

        Also registers the dictionary ``uris``, its entries for the ``predicates`` and ``graphs``
        in use, and the decoded ``readable_quads``. The entries in use are computed eagerly and
        broadcast, so that joining to them never shuffles a whole graph into one task.
        """
        log, uris = self.log, self.uris
        history.create_views(log, prefix)
        views = {"uris": uris, "readable_quads": dictionary.decode_snapshot(log, uris)}
        for name, column in (("predicates", "pred"), ("graphs", "graph_id")):
            views[name] = broadcast_if_small(
                filter_by_batch_keys(uris, log.select(column).toDF("id"), ["id"])
            )
        for name, df in views.items():
            df.createOrReplaceTempView(prefix + name)

    def quarantine(self, validated: DataFrame) -> DataFrame:
        """Deduplicate and store calls with a rejection ``reason``, returning the new ones."""
        rejected = self.read("rejected")
        calls = validated.dropna(subset="reason").to(rejected.schema).distinct()
        return self.append(
            "rejected",
            filter_join_null_safe(calls, rejected, calls.columns, "left_anti"),
        )

    def register(self, iris: DataFrame) -> DataFrame:
        """Add to the dictionary each new ``uri`` that is marked ``added`` at least once.

        Returns the entries for the given IRIs, with an ``is_new`` flag. These suffice to encode the
        batch, so the dictionary is scanned once and never shuffled for a small batch. For up to
        :data:`PROBE_IRIS` IRIs, only the row groups that may contain a match are read.
        """
        scratch, uri = ScratchTable(), col("uri")
        distinct_iris = iris.groupBy(uri).agg(bool_or("added").alias("added"))
        size_metrics = {
            "iris": count(uri),
            "bytes": zeroifnull(F.sum(octet_length(uri))),
        }
        batch_iris, max_id = run_concurrently(
            self.spark,
            lambda: scratch.save(distinct_iris, **size_metrics),
            self.highest_id,
        )
        if (
            scratch.metrics["iris"] <= PROBE_IRIS
            and scratch.metrics["bytes"] <= PROBE_BYTES
        ):
            lookup_keys = [
                key
                for (key,) in batch_iris.select(uri.cast("binary")).dropna().collect()
            ]
            existing = materialize(
                self.uris.filter(build_pushdown_in_filter("uri", lookup_keys))
            )
        else:
            existing = materialize(self.uris.join(batch_iris, "uri", "left_semi"))
        new = self.append(
            "uris",
            dictionary.build_new_entries(existing, batch_iris.filter("added"), max_id),
        )
        return existing.unionByName(new).withColumn("is_new", col("id") > max_id)

    def append_unlogged(self, df: DataFrame) -> DataFrame:
        """Append and return the distinct rows that are not already in the log.

        Only the batch's version range is scanned, and only matching log rows are shuffled.
        """
        version = col("version_no")
        scratch = ScratchTable()
        incoming = scratch.save(
            df.select(*history.LOG_COLUMNS).distinct(),
            lowest=F.min(version),
            highest=F.max(version),
        )
        in_range = version.between(
            lit(scratch.metrics["lowest"]), lit(scratch.metrics["highest"])
        )
        existing = filter_join_null_safe(
            self.log.filter(in_range), incoming, history.LOG_COLUMNS, "left_semi"
        )
        # Materialize: range partitioning reads its input twice, and the log may span many files.
        new_rows = materialize(
            filter_join_null_safe(incoming, existing, history.LOG_COLUMNS, "left_anti")
        )
        return self.append("log", repartition_log(new_rows))

    def _last_standing(self, footer_max: int, dropped_versions: set[int]) -> int | None:
        """Return the latest version left after some graphs rolled back ``dropped_versions``.

        ``footer_max`` is the maximum version before those rollbacks.
        """
        if footer_max not in dropped_versions:
            return footer_max
        version = col("version_no")
        lower_bound = footer_max
        while lower_bound in dropped_versions:
            lower_bound -= 1
        (recent_max,) = (
            self.log.filter(version >= lower_bound).agg(F.max(version)).first()
        )
        return (
            self.log.agg(F.max(version)).first()[0]
            if recent_max is None
            else recent_max
        )


def _parse_partition_versions(partitions: Iterable[str]) -> set[int]:
    matches = (
        re.search(r"/version_no=(-?[0-9]+)$", partition) for partition in partitions
    )
    return {int(match[1]) for match in matches if match}


def repartition_log(log: DataFrame) -> DataFrame:
    """Range-partition log rows so that a small version writes one file and a large one many."""
    num_partitions = int(log.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return log.repartitionByRange(
        num_partitions, *_LOG_PARTITIONS, F.hash(*history.CONTENT_COLUMNS)
    )
