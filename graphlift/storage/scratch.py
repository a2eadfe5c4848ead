"""Intermediate results, stored in the shared checkpoint directory to survive executor loss.

Results are written as Parquet. Besides truncating lineage, this gives Spark accurate sizes for
broadcast decisions and enables column pruning in later steps.
"""

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from graphlift.storage.folders import TemporaryFolder, total_bytes

_scratch_scope: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="graphlift-"))
    return sc.getCheckpointDir()


def _create_temp_folder(spark: SparkSession) -> TemporaryFolder:
    folder = TemporaryFolder(spark, _get_checkpoint_dir(spark))
    if (scope_folders := _scratch_scope.get()) is not None:
        scope_folders.append(folder)
    return folder


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder that is deleted when the enclosing scope or the application exits."""
    return _create_temp_folder(spark).path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in the block on exit. Required for long-running jobs."""
    scope_folders: list[TemporaryFolder] = []
    token = _scratch_scope.set(scope_folders)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        for folder in scope_folders:
            folder.discard()


class ScratchTable:
    """Checkpoints the state of an iterative job. Each save deletes the previous checkpoint."""

    def __init__(self) -> None:
        self.metrics: dict[str, Any] = {}
        self._folder: TemporaryFolder | None = None

    def save(self, rows: DataFrame, **metrics: Column) -> DataFrame:
        """Write the rows to scratch storage and read them back.

        ``metrics`` are aggregates computed during the write and stored in :attr:`metrics`.
        """
        spark = rows.sparkSession
        folder = _create_temp_folder(spark)
        path = f"{folder.path}/rows"
        self.metrics = write_observed(rows, path, **metrics)
        if self._folder:
            self._folder.discard()
        self._folder = folder
        return spark.read.schema(rows.schema).parquet(path)

    def total_bytes(self, spark: SparkSession) -> int:
        """Return the on-disk size of the most recently saved rows."""
        return total_bytes(spark, self._folder.path)


class AppendOnlyScratchTable:
    """Accumulates an iterative job's results as immutable parts that are read in a single scan."""

    def __init__(self) -> None:
        self.metrics: dict[str, Any] = {}
        self._paths: list[str] = []

    def add(self, rows: DataFrame, **metrics: Column) -> DataFrame:
        """Append a new part and read it back; see :meth:`ScratchTable.save`."""
        self._reader = rows.sparkSession.read.schema(rows.schema)
        self._paths.append(f"{create_scratch_folder(rows.sparkSession)}/rows")
        self.metrics = write_observed(rows, self._paths[-1], **metrics)
        return self.read(first_part=-1)

    def read(self, first_part: int = 0) -> DataFrame:
        """Read the parts from index ``first_part`` onward. At least one such part must exist."""
        return self._reader.parquet(*self._paths[first_part:])


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to scratch storage so that later steps reuse them without recomputation."""
    return ScratchTable().save(rows)


def write_observed(
    rows: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: list[str] | None = None,
    options: Mapping[str, str] | None = None,
    **metrics: Column,
) -> dict[str, Any]:
    """Write rows to a new folder and return the aggregate ``metrics`` observed during the write."""
    observation = Observation()
    if metrics:
        rows = rows.observe(
            observation, *(expr.alias(name) for name, expr in metrics.items())
        )
    rows.write.save(path, file_format, partitionBy=partition_by, **options or {})
    return observation.get if metrics else {}
