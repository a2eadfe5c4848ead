"""Avoid full scans by using Parquet Bloom filters and footer statistics."""

from collections.abc import Collection
from functools import cache

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

ROW_GROUP_ROWS = 250_000

# Only Spark's DataSource V2 Parquet reader supports aggregate pushdown to the footers.
_AGGREGATE_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}
_MISSING_STATISTICS_ERRORS = ("No min/max found", "UNABLE_TO_INFER_SCHEMA")


def bloom_filter_options(
    column: str, row_group_rows: int = ROW_GROUP_ROWS
) -> dict[str, str]:
    """Return writer options that add a Bloom filter on ``column`` to each row group.

    At four bytes per value the false positive rate is about 1 in 30,000, so row groups are still
    skipped when looking up hundreds of values at once. Smaller row groups get smaller filters.
    """
    return {
        f"parquet.bloom.filter.enabled#{column}": "true",
        f"parquet.bloom.filter.fpp#{column}": "0.00001",
        f"parquet.bloom.filter.candidates.number#{column}": "10",
        "parquet.bloom.filter.adaptive.enabled": "true",
        "parquet.bloom.filter.max.bytes": str(1 << (4 * row_group_rows).bit_length()),
        "parquet.block.row.count.limit": str(row_group_rows),
    }


def build_pushdown_in_filter(
    column: str, values: Collection[bytes], data_type: str = "string"
) -> Column:
    """Build an IN predicate on a string or binary column for pushdown to Bloom filters."""
    literals = ", ".join(f"{data_type}(X'{value.hex()}')" for value in values)
    return expr(f"{column} IN ({literals})") if values else lit(False)


def read_column_max(
    spark: SparkSession, paths: Collection[str], column_ddl: str
) -> int | None:
    """Return the maximum of an integer column, given as ``"name type"``, across Parquet paths.

    Only the footers are read, unless a file was written without statistics. Spark resolves footer
    columns by position, so all files must have the same columns in the same order.
    """
    if not paths:
        return None
    max_expr = F.max(column_ddl.split()[0])
    try:
        return footer_session(spark).read.parquet(*paths).agg(max_expr).collect()[0][0]
    except (Py4JJavaError, PySparkException) as error:
        if not any(message in str(error) for message in _MISSING_STATISTICS_ERRORS):
            raise
        return (
            spark.read.schema(column_ddl).parquet(*paths).agg(max_expr).collect()[0][0]
        )


@cache
def footer_session(spark: SparkSession) -> SparkSession:
    """Return a separate session with aggregate pushdown enabled, so other plans are unaffected."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in (spark.conf.getAll | _AGGREGATE_PUSHDOWN_SETTINGS).items():
        if inherited_conf.get(key) != value:
            session.conf.set(key, value)
    return session
