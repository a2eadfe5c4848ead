"""Write files with explicit names, which Spark's built-in writers do not support."""

import shutil
import sys
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    concat_ws,
    lit,
    regexp_replace,
    right,
    sha2,
    sort_array,
    substring_index,
    when,
)

from graphlift.operators.frames import block_index
from graphlift.storage import folders
from graphlift.storage.scratch import create_scratch_folder, scratch_scope

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LINES_PER_TASK = 1_000_000

_COPY_BYTES = 1 << 22

# Unsafe patterns in file names derived from data, and their escape sequences.
_NAME_ESCAPES = (
    (r"%(?=25|3A|00|2E|5F|-|\+)", "%25"),  # would be mistaken for an escape sequence
    (r":", "%3A"),  # Hadoop cannot list such a file
    (r"\x00", "%00"),
    (r"(?<![^/])\.", "%2E"),  # would hide the file or allow path traversal
    (r"(?<![^/])_", "%5F"),  # would hide the file from Spark
    (r"(?<![^/])(?=/)", "%-"),  # empty folder name
    (r"(?<![^/])\z", "%+"),  # empty file name
)


def safe_file_name(name: Column) -> Column:
    """Escape a relative path to prevent path traversal and hidden files, without collisions."""
    for pattern, escape in _NAME_ESCAPES:
        name = regexp_replace(name, pattern, escape)
    return name


def write_files(
    rows: DataFrame,
    folder: str,
    name: Column,
    content: Column,
    header: str = "",
    ending: str = "",
) -> None:
    """Write text or bytes to named files from the executors, starting each with ``header``.

    A file's rows must be contiguous within one partition. ``ending`` is appended to each name,
    with ``{partition}`` replaced by the partition id. Files are written atomically, so failed or
    duplicate task attempts are safe.
    """
    written_files = _write(rows, folder, safe_file_name(name), content, header, ending)
    write_counts = written_files.groupBy("name").count()
    if duplicate_name := write_counts.agg(
        F.max(when(col("count") > 1, col("name")))
    ).first()[0]:
        raise ValueError(
            f"the rows of {duplicate_name!r} were not adjacent, so it is incomplete"
        )


def write_in_parts(
    rows: DataFrame, folder: str, name: Column, part: Column, content: Column
) -> None:
    """Like :func:`write_files`, but rows only need to be contiguous within each numbered ``part``.

    Parts are staged in parallel in scratch space. One task per file then concatenates their raw
    bytes in order.
    """
    spark = rows.sparkSession
    folders.make_folder(spark, folder)
    with scratch_scope():
        staging_folder = create_scratch_folder(spark)
        parts = _write(
            rows, staging_folder, concat_ws("/", safe_file_name(name), part), content
        ).select(
            regexp_replace("name", r"/[^/]*+\z", "").alias("name"),
            substring_index("name", "/", -1).cast("bigint").alias("part"),
        )
        parts_by_file = parts.repartition(
            spark.sparkContext.defaultParallelism, "name"
        ).groupBy("name")
        files = parts_by_file.agg(sort_array(collect_list("part")).alias("parts"))
        uris = (folders.arrow_uri(spark, path) for path in (staging_folder, folder))
        files.mapInArrow(partial(_concat_parts, *uris), files.schema).count()


def write_lines(lines: DataFrame, folder: str, text_column: str) -> None:
    """Write one UTF-8 file per ``file_path``, with lines ordered by ``line_no``."""
    part = block_index(col("line_no") - 1, LINES_PER_TASK)
    sorted_lines = lines.repartition("file_path", part).sortWithinPartitions(
        "file_path", "line_no"
    )
    write_in_parts(
        sorted_lines, folder, col("file_path"), part, concat(text_column, lit("\n"))
    )


def safe_folder_name(name: Column) -> Column:
    """Return a safe folder name for a graph or table.

    A name that file systems might reject becomes its sanitized suffix plus a hash of the full name.
    """
    sanitized_suffix = right(regexp_replace(name, r"[^A-Za-z0-9]++", "-"), lit(32))
    hashed_name = concat_ws("-", sanitized_suffix, sha2(name, 256))
    return when(name.rlike(r"\A[\w :/.#-]{1,63}\z"), name).otherwise(hashed_name)


def _write(
    rows: DataFrame,
    folder: str,
    name: Column,
    content: Column,
    header: str = "",
    ending: str = "",
) -> DataFrame:
    """Return a DataFrame that writes the files when evaluated and lists each file's ``name``."""
    spark = rows.sparkSession
    folders.make_folder(spark, folder)
    write_partition = partial(
        _write_partition, folders.arrow_uri(spark, folder), header.encode(), ending
    )
    chunks = rows.select(name.alias("name"), content.cast("binary").alias("bytes"))
    return chunks.mapInArrow(write_partition, "name string")


@contextmanager
def _open_atomic_output(file_system: FileSystem, path: str) -> Iterator[pa.NativeFile]:
    parent = path.rpartition("/")[0]
    temp_path = f"{parent}/.{uuid.uuid4().hex}.draft"
    file_system.create_dir(parent)
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    file_system.move(temp_path, path)


def _write_partition(
    uri: str, header: bytes, ending: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = FileSystem.from_uri(uri)
    for stem, chunks in groupby(_iter_file_chunks(batches), key=itemgetter(0)):
        name = stem + ending.format(partition=TaskContext.get().partitionId())
        with _open_atomic_output(file_system, f"{root}/{name}") as stream:
            stream.write(header)
            for _, content in chunks:
                stream.write(content)
        yield pa.record_batch({"name": [name]})


def _concat_parts(
    staging_uri: str, uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    staging_fs, staging_root = FileSystem.from_uri(staging_uri)
    file_system, root = FileSystem.from_uri(uri)
    for batch in batches:
        for name, parts in zip(*batch.to_pydict().values()):
            if len(set(parts)) < len(parts):
                raise ValueError(f"the rows of a part of {name!r} were not adjacent")
            with _open_atomic_output(file_system, f"{root}/{name}") as stream:
                for part in parts:
                    with staging_fs.open_input_file(
                        f"{staging_root}/{name}/{part}"
                    ) as source:
                        shutil.copyfileobj(
                            source, stream, min(source.size() + 1, _COPY_BYTES)
                        )
        yield batch


def _iter_file_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.Buffer]]:
    for batch in batches:
        encoded_names = pc.run_end_encode(batch["name"])
        grouped_bytes = pa.ListArray.from_arrays(
            [0, *encoded_names.run_ends.to_pylist()], batch["bytes"]
        )
        contents = pc.binary_join(grouped_bytes, pa.scalar(b"", batch["bytes"].type))
        yield from zip(
            encoded_names.values.to_pylist(),
            (content.as_buffer() for content in contents),
        )
