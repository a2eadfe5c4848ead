"""Atomic multi-table commits for the tables in one folder.

A table is a list of segments: folders written by Spark, each within one partition. A commit is a
small JSON manifest that lists the segments of every table. Uncommitted files from an interrupted
job appear in no manifest and are never read, which is enough to make jobs safely restartable.
"""

import json
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set, concat, concat_ws, expr, lit, nvl
from pyspark.sql.types import StructType

from graphlift.storage import folders
from graphlift.storage.scratch import ScratchTable, write_observed

_COMMIT_KEYS = ("segments", "adopted", "marks")
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class TableSpec:
    """A table's DDL schema and layout. ``partitions`` maps names to integer SQL expressions."""

    schema: str
    partitions: Mapping[str, str] = field(default_factory=dict)
    file_format: str = "parquet"
    write_options: Mapping[str, str] = field(default_factory=dict)

    @property
    def partition(self) -> Column:
        """A row's partition path within a write, as ``/name=value``; empty if unpartitioned."""
        path_parts = (
            concat(
                lit(f"/{name}="), nvl(expr(sql).cast("string"), lit(_NULL_PARTITION))
            )
            for name, sql in self.partitions.items()
        )
        return concat_ws("", *path_parts)


class TableSet:
    """The tables in ``folder`` as of the latest commit. Concurrent writers are not supported.

    :attr:`marks` are integer progress markers that a job commits together with its data.
    """

    def __init__(
        self, spark: SparkSession, folder: str, specs: Mapping[str, TableSpec]
    ):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.marks: dict[str, int] = {}
        self._specs = specs
        self._segments: dict[str, list[str]] = {}
        self._adopted: dict[str, dict] = {}
        self.commit_no = 0
        self.refresh()

    @property
    def is_new(self) -> bool:
        """Whether nothing has been committed yet."""
        return self.commit_no == 0

    def refresh(self) -> None:
        """Load the latest commit, discarding any uncommitted changes."""
        step = 1
        while step:
            if folders.exists(self.spark, self._commit_path(self.commit_no + step)):
                self.commit_no += step
                step *= 2
            else:
                step //= 2
        self._segments, self._adopted, self.marks = {}, {}, {}
        if self.commit_no:
            manifest = json.loads(
                folders.read_text(self.spark, self._commit_path(self.commit_no))
            )
            self._segments, self._adopted, self.marks = (
                manifest[key] for key in _COMMIT_KEYS
            )

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit the block's changes, or roll back if it raises. The block reads its own writes."""
        self.refresh()
        old_manifest = self._describe()
        try:
            yield
            if (new_manifest := self._describe()) != old_manifest:
                folders.create_text(
                    self.spark, self._commit_path(self.commit_no + 1), new_manifest
                )
        finally:
            self.refresh()

    def read(self, table: str) -> DataFrame:
        """Return a snapshot of the table. Later commits do not affect the returned DataFrame."""
        rows = self._read(table, self._segments.get(table, []))
        spec = self._specs[table]
        if table not in self._adopted:
            return rows
        adopted = self.spark.read.load(
            self._adopted[table]["path"], spec.file_format, spec.schema
        )
        return adopted.filter(
            ~spec.partition.isin(self._adopted[table]["dropped"])
        ).union(rows)

    def adopt(self, table: str, path: str) -> None:
        """Initialize a table from existing files in any layout, without copying or modifying them."""
        self._adopted[table] = {
            "path": folders.absolute_uri(self.spark, path),
            "dropped": [],
        }

    def append(self, table: str, rows: DataFrame) -> DataFrame:
        """Append rows and read them back from the write's root folder, above its partitions."""
        new_segments = self._write(table, rows)
        self._segments.setdefault(table, []).extend(new_segments)
        return self._read(
            table, ["/".join(segment.split("/")[:2]) for segment in new_segments[:1]]
        )

    def replace(self, table: str, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        self._segments[table] = self._write(table, rows)
        self._adopted.pop(table, None)

    def upsert(
        self, table: str, rows: DataFrame, merge: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Upsert rows by rewriting the affected partitions. ``merge`` returns one row per key."""
        spec = self._specs[table]
        segments = self._segments.get(table, [])
        scratch = ScratchTable()
        if not all(
            f"/{name}=" in segment for name in spec.partitions for segment in segments
        ):
            raise ValueError(
                f"{table!r} was not written in the partitions {list(spec.partitions)}"
            )
        updates = scratch.save(merge(rows), partitions=collect_set(spec.partition))
        affected = [
            path
            for path in segments
            if path.endswith(tuple(scratch.metrics["partitions"]))
        ]
        new_segments = self._write(
            table, merge(self._read(table, affected).unionByName(updates))
        )
        self._segments[table] = sorted({*segments} - {*affected}) + new_segments

    def drop_partition(self, table: str, *values: int) -> None:
        """Drop one partition from a table. This is a metadata-only operation."""
        names = self._specs[table].partitions
        partition = "".join(
            f"/{name}={value}" for name, value in zip(names, values, strict=True)
        )
        segments = self._segments.get(table, [])
        self._segments[table] = [
            path for path in segments if not path.endswith(partition)
        ]
        if adopted := self._adopted.get(table):
            adopted["dropped"] = sorted({*adopted["dropped"], partition})

    def _write(self, table: str, rows: DataFrame) -> list[str]:
        spec = self._specs[table]
        write_path = f"{table}/write={self.commit_no + 1:08d}-{uuid.uuid4().hex}"
        conformed = rows.to(StructType.fromDDL(spec.schema))
        output = conformed.withColumns(
            {name: expr(sql) for name, sql in spec.partitions.items()}
        )
        metrics = write_observed(
            output,
            f"{self.folder}/{write_path}",
            spec.file_format,
            list(spec.partitions),
            spec.write_options,
            partitions=collect_set(spec.partition),
        )
        return [write_path + partition for partition in sorted(metrics["partitions"])]

    def _read(self, table: str, segments: Sequence[str]) -> DataFrame:
        spec = self._specs[table]
        if not segments:
            return self.spark.createDataFrame([], spec.schema).filter(lit(False))
        paths = [f"{self.folder}/{path}" for path in segments]
        base_path = f"{self.folder}/{table}"
        rows = self.spark.read.load(
            paths, spec.file_format, spec.schema, basePath=base_path
        )
        return rows.select(StructType.fromDDL(spec.schema).names)

    def _commit_path(self, commit_no: int) -> str:
        return f"{self.folder}/_commits/{commit_no:08d}.json"

    def _describe(self) -> str:
        segments = {table: paths for table, paths in self._segments.items() if paths}
        manifest = dict(zip(_COMMIT_KEYS, (segments, self._adopted, self.marks)))
        return json.dumps(manifest, indent=1, sort_keys=True)
