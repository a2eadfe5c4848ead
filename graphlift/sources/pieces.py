"""List files recursively and read them in line-aligned splits.

Spark's built-in file sources skip empty files and names that start with ``_`` or ``.``, and do not
provide line numbers. This module skips only writers' metadata and temporary files. An output folder
at any depth resolves to its published run.
"""

import os
import re
import sys
from collections.abc import Iterator
from functools import cache
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    greatest,
    lit,
    make_valid_utf8,
    posexplode,
    regexp_count,
    regexp_extract_all,
    sequence,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import BinaryType, StructField, StructType

from graphlift.storage import folders
from graphlift.storage.outputs import (
    OUTPUT_MARKER,
    RUN_MARKER,
    RUN_NAME,
    resolve_read_path,
)
from graphlift.storage.scratch import AppendOnlyScratchTable, ScratchTable, materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PIECE_BYTES = 32 * 1024 * 1024

# ``file_path`` is relative to the input folder and omits run folders. ``root`` is the file system
# URI, ``location`` is the full path within it, and ``run`` is the enclosing published run or the
# input folder. During traversal, a null ``length`` marks a folder that has yet to be listed.
LISTING = pa.schema(
    dict.fromkeys(("file_path", "root", "location", "run"), pa.string())
    | {"length": pa.int64(), "landed_at": pa.timestamp("us", "UTC")}
)

_BOOKKEEPING = re.compile(
    rf"_SUCCESS|_temporary|{OUTPUT_MARKER}|{RUN_MARKER}"
    r"|\..*\.crc|.*\._COPYING_|.*[0-9a-f]{32}\.draft"
)
_SEARCH_BYTES = 1 << 16
_ENTRIES_PER_BATCH = 10_000
_FOLDERS_PER_TASK = 16


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Eagerly list all files under a folder, returning one :data:`LISTING` row per file.

    Traversal is breadth-first, with each level's folders distributed across tasks. A process holds
    at most one folder's paths in memory, or one batch of paths on a mounted file system.
    """
    uri = folders.arrow_uri(spark, resolve_read_path(spark, folder))
    schema = from_arrow_schema(LISTING)
    root_path = FileSystem.from_uri(uri)[1]
    root_row = {"file_path": "", "root": uri, "location": root_path, "run": root_path}
    pending_folders = spark.range(0, 1, 1, 1).select(
        *(lit(value).alias(name) for name, value in root_row.items())
    )
    entries = AppendOnlyScratchTable()
    is_folder = col("length").isNull()
    while True:
        level_entries = entries.add(
            pending_folders.mapInArrow(_list_folders, schema),
            folders=count_if(is_folder),
        )
        if not (num_folders := entries.metrics["folders"]):
            return entries.read().where(~is_folder)
        num_tasks = min(
            num_folders // _FOLDERS_PER_TASK + 1,
            4 * spark.sparkContext.defaultParallelism,
        )
        pending_folders = (
            level_entries.where(is_folder).select(*root_row).repartition(num_tasks)
        )


def _list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    get_file_system = cache(FileSystem.from_uri)
    pending_folders = (folder for batch in batches for folder in batch.to_pylist())
    rows = (
        row
        for folder in pending_folders
        for row in _list_published_entries(get_file_system(folder["root"])[0], folder)
    )
    for batch_rows in batched(rows, _ENTRIES_PER_BATCH):
        yield pa.RecordBatch.from_pylist(batch_rows, LISTING)


def _list_published_entries(file_system: FileSystem, folder: dict) -> Iterator[dict]:
    """Yield a folder's files and subfolders, including only the published run of an output."""
    output_marker = file_system.get_file_info(f"{folder['location']}/{OUTPUT_MARKER}")
    run_paths = {}
    for entry in _iter_file_infos(file_system, folder["location"]):
        if output_marker.type != FileType.NotFound and (
            run_match := RUN_NAME.fullmatch(entry.base_name)
        ):
            run_paths[int(run_match[1])] = entry.path
        elif not _BOOKKEEPING.fullmatch(entry.base_name):
            path = folder["file_path"] + entry.base_name
            row = folder | {"location": entry.path}
            if entry.is_file:
                yield row | {
                    "file_path": path,
                    "length": entry.size,
                    "landed_at": entry.mtime,
                }
            elif entry.type == FileType.Directory:
                yield row | {"file_path": f"{path}/"}
    for _, path in sorted(run_paths.items(), reverse=True):
        if file_system.get_file_info(f"{path}/{RUN_MARKER}").is_file:
            yield from _list_published_entries(
                file_system, folder | {"location": path, "run": path}
            )
            return


def _iter_file_infos(file_system: FileSystem, folder: str) -> Iterator[FileInfo]:
    if isinstance(file_system, LocalFileSystem):
        with os.scandir(folder) as entries:
            yield from (file_system.get_file_info(entry.path) for entry in entries)
    else:
        yield from file_system.get_file_info(FileSelector(folder))


class FileSplits(NamedTuple):
    """File byte ``ranges`` from ``start`` to ``end``, and the number of tasks to read them with."""

    ranges: DataFrame
    tasks: int


def plan_file_splits(files: DataFrame, piece_bytes: int) -> FileSplits:
    """Split listed files into ranges of at most ``piece_bytes``. An empty file gets one range."""
    if piece_bytes < 2 or piece_bytes % 2:
        raise ValueError("piece_bytes must be positive and even")
    scratch_table = ScratchTable()
    length = col("length")
    saved_listing = scratch_table.save(files, size=zeroifnull(F.sum(length)))
    start_offsets = sequence(lit(0), greatest(length - 1, lit(0)), lit(piece_bytes))
    ranges = saved_listing.withColumn("start", explode(start_offsets))
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(
        scratch_table.metrics["size"] // max(piece_bytes, PIECE_BYTES), parallelism
    )
    return FileSplits(ranges.withColumn("end", col("start") + piece_bytes), num_tasks)


def read_ranges(ranges: DataFrame, num_tasks: int) -> DataFrame:
    """Read each file range into a new ``raw_bytes`` column.

    ``start`` and ``end`` must be multiples of the length of ``line_end``. Unless ``line_end`` is
    null, both advance to the next line start, so that each line belongs to exactly one range.
    """
    schema = StructType([*ranges.schema, StructField("raw_bytes", BinaryType())])
    return ranges.repartition(num_tasks).mapInArrow(_read_range_batches, schema)


def _read_range_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    get_file_system = cache(FileSystem.from_uri)
    for batch in batches:
        for row_index, row in enumerate(batch.to_pylist()):
            with get_file_system(row["root"])[0].open_input_file(
                row["location"]
            ) as file:
                start = _find_next_line_start(file, row["start"], row["line_end"])
                end = _find_next_line_start(file, row["end"], row["line_end"])
                content = file.read_at(end - start, start)
            yield batch.slice(row_index, 1).append_column(
                "raw_bytes", pa.array([content])
            )


def _find_next_line_start(
    file: pa.NativeFile, offset: int, line_end: bytes | None
) -> int:
    if offset == 0 or line_end is None:
        return min(offset, file.size())
    width = len(line_end)
    for start in range(offset - width, file.size(), _SEARCH_BYTES):
        buffer = file.read_at(_SEARCH_BYTES, start)
        code_units = np.frombuffer(buffer, f"<u{width}", len(buffer) // width)
        if (
            matches := np.flatnonzero(code_units == int.from_bytes(line_end, "little"))
        ).size:
            return start + (int(matches[0]) + 1) * width
    return file.size()


def lines_before(count_column: str) -> Column:
    """Count the lines preceding each split in its file, given per-split newline counts."""
    return F.sum(count_column).over(
        Window.partitionBy("location").orderBy("start")
    ) - col(count_column)


def split_lines(splits: DataFrame, text: Column, *extra_columns: str) -> DataFrame:
    """Explode each split into one row per line, with ``file_path``, ``line_no`` and ``line_text``.

    Lines end at LF or CRLF, and line numbers are offset by ``lines_before``. A trailing newline
    does not add an empty line.
    """
    lines = regexp_extract_all(
        text, lit(r"(?!\z)((?:[^\r\n]++|\r(?!\n))*+)(?:\r?\n|\z)"), 1
    )
    indexed_lines = splits.select("*", posexplode(lines).alias("index", "line_text"))
    line_no = (col("lines_before").cast("bigint") + col("index") + 1).alias("line_no")
    return indexed_lines.select("file_path", line_no, "line_text", *extra_columns)


def read_file_lines(files: DataFrame, piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """Read listed UTF-8 files as numbered lines, with each file's ``landed_at`` timestamp.

    A first pass counts the lines in each split, so numbering them does not stage or shuffle text.
    """
    ranges, num_tasks = plan_file_splits(
        files.withColumn("line_end", lit(b"\n")), piece_bytes
    )
    text = make_valid_utf8(col("raw_bytes").cast("string"))
    ranges_with_counts = read_ranges(ranges, num_tasks).withColumn(
        "line_ends", regexp_count(text, lit("\n"))
    )
    ranges_with_offsets = ranges_with_counts.drop("raw_bytes").withColumns(
        {
            "lines_before": lines_before("line_ends"),
            "landed_at": col("landed_at").cast("timestamp_ntz"),
        }
    )
    return split_lines(
        read_ranges(materialize(ranges_with_offsets), num_tasks), text, "landed_at"
    )


def read_lines(
    spark: SparkSession, folder: str, piece_bytes: int = PIECE_BYTES
) -> DataFrame:
    """Read all files under a folder as numbered lines; see :func:`read_file_lines`."""
    return read_file_lines(list_files(spark, folder), piece_bytes)
