"""Streaming row-to-triple conversion. A streamed :class:`~graphlift.model.Table` needs a primary key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, explode, lit, when
from pyspark.sql.streaming import StreamingQuery

from graphlift.concurrency import run_concurrently
from graphlift.functions.iris import KeyPart, keyed_row_iri
from graphlift.model import Database, Table
from graphlift.operators.frames import join_skewed, filter_by_batch_keys, union_all
from graphlift.operators.lift import Link, lift_table, link_targets, link_values
from graphlift.storage.scratch import ScratchTable
from graphlift.storage.table_set import TableSet, TableSpec
from graphlift.streaming.runner import (
    save_pending_rows,
    start,
    start_transactional_stream,
    union_pending_rows,
)


def lift_rows(
    database: Database, table_name: str, output_path: str, interval: str | None = None
) -> StreamingQuery:
    """Append the triples of one streamed table to a Parquet folder; the other tables are static.

    The query is stateless, and Spark's file sink commits each micro-batch exactly once.
    """
    triples = lift_table(database, database[table_name])
    writer = triples.writeStream.format("parquet").option("path", output_path)
    return start(writer, f"{output_path}/_checkpoint", interval)


class ResolvedLinks(TableSet):
    """Foreign key edges between two streamed tables whose rows may arrive out of order.

    A reference stays in ``waiting`` until its target appears in ``arrived``, and then moves to
    ``edges``. Only unresolved references are buffered. A stream-stream join would retain every
    referencing row indefinitely, with all rows for a hot key in one state partition.
    """

    def __init__(self, spark: SparkSession, folder: str):
        edges_spec = TableSpec(
            "s string, p string, o string, via_columns array<string>"
        )
        pending_spec = TableSpec(f"{edges_spec.schema}, since int", {"since": "since"})
        specs = {
            "arrived": TableSpec("o string"),
            "waiting": pending_spec,
            "edges": edges_spec,
        }
        super().__init__(spark, folder, specs)

    def follow(
        self, child: Table, parent: Table, interval: str | None = None
    ) -> StreamingQuery:
        """Start a stream that resolves the child's foreign keys to the parent's primary key."""
        foreign_keys = [
            key
            for key in child.foreign_keys
            if (key.ref_table, key.ref_columns) == (parent.name, parent.primary_key)
        ]
        if not foreign_keys:
            raise ValueError(
                f"{child.name} has no foreign key to the key of {parent.name}"
            )
        link = Link(child, parent, foreign_keys)
        key_parts = [
            KeyPart(column, col(name), parent.types[column])
            for name, column in zip(link.key_names, link.ref_columns)
        ]
        references_df = link_values(link).select(
            "s",
            lit(link.predicate).alias("p"),
            keyed_row_iri(parent.name, key_parts).alias("o"),
            "via_columns",
        )
        stream_df = union_all([references_df, link_targets(link).select("o")])
        return start_transactional_stream(
            stream_df, self, "links", self._resolve, interval
        )

    def references(self) -> DataFrame:
        """Return all references so far, one row per ``fk_column``, with a ``resolved`` flag."""
        fk_column = explode("via_columns").alias("fk_column")
        return union_all(
            self.read(table).select(
                "s", "p", "o", fk_column, lit(resolved).alias("resolved")
            )
            for table, resolved in (("edges", True), ("waiting", False))
        )

    def _resolve(self, batch_df: DataFrame) -> None:
        is_target = col("s").isNull()
        self.append("arrived", batch_df.filter(is_target))
        references_df = union_pending_rows(self, batch_df.filter(~is_target))
        targets_df = filter_by_batch_keys(
            self.read("arrived"), references_df, ["o"]
        ).withColumn("found", lit(True))
        is_resolved = col("found").isNotNull()
        scratch = ScratchTable()
        joined_df = scratch.save(
            join_skewed(references_df, targets_df, "o", "left"),
            released=collect_set(when(is_resolved, col("since"))),
        )
        run_concurrently(
            self.spark,
            lambda: self.append("edges", joined_df.filter(is_resolved)),
            lambda: save_pending_rows(
                self, joined_df.filter(~is_resolved), scratch.metrics["released"]
            ),
        )
