"""Streaming sources and helpers for writing streams to tables exactly once."""

from collections.abc import Callable, Collection
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from graphlift.concurrency import run_concurrently
from graphlift.sources.pieces import list_files
from graphlift.storage.scratch import ScratchTable, create_scratch_folder, scratch_scope
from graphlift.storage.table_set import TableSet, TableSpec

FILES_PER_COMMIT = 100_000
# The table in which :func:`start_folder_stream` tracks processed files.
PROCESSED_FILES_SPECS = {"handled": TableSpec("location string")}

# By default Spark ignores files over a week older than the newest, which can drop late copies.
_MAX_FILE_AGE = "36500d"


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read the Parquet files that land in a folder as a streaming DataFrame."""
    return spark.readStream.load(folder, "parquet", schema, maxFileAge=_MAX_FILE_AGE)


def start(
    writer: DataStreamWriter, checkpoint: str, interval: str | None
) -> StreamingQuery:
    """Start a query that triggers every ``interval`` or, if unset, processes available data and stops."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def start_transactional_stream(
    stream_df: DataFrame,
    tables: TableSet,
    name: str,
    process_batch: Callable[[DataFrame], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that applies ``process_batch`` to the tables in one transaction per micro-batch.

    Spark may replay the last batch after a restart. The batch ID is committed with the changes,
    so replays are detected and skipped. The checkpoint is stored in the tables' folder, under
    ``name``, because the checkpoint and the tables are only valid together.
    """
    batch_id_key = f"batch:{name}"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(), tables.transaction():
            # Stage the batch so the stream's plan runs exactly once, however often it is read.
            staging_path = f"{create_scratch_folder(tables.spark)}/batch"
            batch_df.write.parquet(staging_path)
            if batch_id > tables.marks.get(batch_id_key, -1):
                process_batch(
                    tables.spark.read.schema(batch_df.schema).parquet(staging_path)
                )
                tables.marks[batch_id_key] = batch_id

    writer = stream_df.writeStream.foreachBatch(commit_batch)
    return start(writer, f"{tables.folder}/_checkpoints/{name}", interval)


def start_folder_stream(
    folder: str,
    tables: TableSet,
    process_files: Callable[[DataFrame], None],
    interval: str | None = None,
    files_per_commit: int = FILES_PER_COMMIT,
) -> StreamingQuery:
    """Poll a folder and pass listings of new files to ``process_files``, which updates the tables.

    Spark's file source skips empty and hidden files and keeps all paths on the driver, so the
    stream is only used as a trigger. Each trigger runs a distributed listing and anti-joins it to
    the :data:`PROCESSED_FILES_SPECS` table. That table is the only state and is committed with the
    changes, about ``files_per_commit`` files at a time, so each file is processed exactly once.
    """
    spark = tables.spark

    def process_backlog(_: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            tables.refresh()
            unprocessed_df = list_files(spark, folder).join(
                tables.read("handled"), "location", "anti"
            )
            backlog = ScratchTable()
            new_files_df = backlog.save(unprocessed_df, files=count("location"))
            num_commits = ceil(backlog.metrics["files"] / files_per_commit)
            for bucket in range(num_commits):
                commit_files(
                    new_files_df.filter(
                        pmod(xxhash64("location"), lit(num_commits)) == bucket
                    )
                )

    def commit_files(files_df: DataFrame) -> None:
        with scratch_scope(), tables.transaction():
            run_concurrently(
                spark,
                lambda: process_files(files_df),
                lambda: tables.append("handled", files_df),
            )

    trigger_df = spark.readStream.format("rate-micro-batch").load(
        rowsPerBatch=1, numPartitions=1
    )
    return start(
        trigger_df.writeStream.foreachBatch(process_backlog),
        create_scratch_folder(spark),
        interval,
    )


def union_pending_rows(tables: TableSet, new_df: DataFrame) -> DataFrame:
    """Union new rows with the pending rows in the ``waiting`` table.

    The table is partitioned by ``since``, the number of the last commit before a row arrived.
    """
    return new_df.withColumn("since", lit(tables.commit_no)).unionByName(
        tables.read("waiting")
    )


def save_pending_rows(
    tables: TableSet, pending_df: DataFrame, changed_partitions: Collection[int]
) -> None:
    """Save the rows from :func:`union_pending_rows` that are still pending.

    ``changed_partitions`` holds the ``since`` values of the rows that are no longer pending. Only
    those partitions are rewritten, so rows that never resolve are otherwise left in place.
    """
    for since in changed_partitions:
        tables.drop_partition("waiting", since)
    tables.append(
        "waiting",
        pending_df.filter(col("since").isin(tables.commit_no, *changed_partitions)),
    )
