"""Read Parquet tables and encode their table and column names."""

import re
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from graphlift.storage.outputs import resolve_read_path

# Session config: the number of partitions that compute-heavy jobs repartition their input into.
REPARTITION_TASKS_KEY = "spark.graphlift.spreadTasks"
# Metadata table that describes the other tables in its folder.
CATALOG_TABLE = "db_catalog"
# Column of a restored table holding each row's position in the dumps. The catalog omits it.
ORIGIN_COLUMN = "__origin"

# Characters that would hide a folder from Spark, act as a glob or resolve to another path.
_UNSAFE_NAME_PATTERN = re.compile(r"\A[._]|[%/\\:=*?\[\]{}\x00-\x1F]")


def encode_table_name(table_name: str) -> str:
    """Return a table's Parquet file or folder name, percent-encoding unsafe characters."""
    return (
        _UNSAFE_NAME_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", table_name)
        + ".parquet"
    )


def encode_column_names(names: Sequence[str]) -> list[str]:
    """Map a table's full list of column names to their physical Parquet names.

    Spark is case-insensitive, so each name that would collide gets its own bytes appended in hex.
    """
    counts = Counter(name.upper().lower() for name in (*names, ORIGIN_COLUMN))
    return [
        name if counts[name.upper().lower()] == 1 else f"{name}#{name.encode().hex()}"
        for name in names
    ]


def read_parquet(spark: SparkSession, path: str, spread: bool = False) -> DataFrame:
    """Read a Parquet file, folder or published output.

    Spark cannot split a row group, so a table with few row groups has low parallelism. Set
    ``spread`` for jobs that benefit from repartitioning first. It takes effect only if the session
    sets :data:`REPARTITION_TASKS_KEY`.
    """
    df = spark.read.parquet(resolve_read_path(spark, path))
    num_partitions = spark.conf.get(REPARTITION_TASKS_KEY, None)
    return df.repartition(int(num_partitions)) if spread and num_partitions else df
