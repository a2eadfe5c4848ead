"""General utilities for combining DataFrames whose keys may be skewed."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    from_json,
    inline,
    last,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from graphlift.storage.scratch import ScratchTable

BLOCK_ROWS = 100_000
# Broadcast threshold for key tables, checked against their actual row count.
BROADCAST_ROWS = 200_000


def create_local_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small metadata DataFrame that has size statistics and needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def constant_array(values: Sequence, element_type: str) -> Column:
    """Build an array literal of any length in one call instead of one call per element."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def with_optimizer_barrier(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pass ``columns`` through a single-row generator without changing their values.

    This stops Spark from pushing down filters on those columns or reusing their partitioning.
    """
    generator = inline(array(struct(*columns)))
    return df.select(generator, *(name for name in df.columns if name not in columns))


def join_skewed(
    df: DataFrame, aggregated: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a DataFrame with potentially skewed keys to one aggregated by those keys.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle. An aggregate on the join key is already partitioned and runs in the join's stage,
    which prevents the split. An optimizer barrier on its keys forces a separate shuffle, whose
    measured size also determines whether it is broadcast instead.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    return df.join(with_optimizer_barrier(aggregated, join_keys), join_keys, how)


def broadcast_if_small(entries: DataFrame) -> DataFrame:
    """Eagerly materialize and count ``entries``. If small, broadcast them to avoid a shuffle."""
    scratch_table = ScratchTable()
    materialized = scratch_table.save(entries, size=count(lit(1)))
    return (
        broadcast(materialized)
        if scratch_table.metrics["size"] <= BROADCAST_ROWS
        else materialized
    )


def filter_by_batch_keys(
    table: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter a table to the rows whose keys occur in a batch.

    In an outer or anti join Spark cannot broadcast the batch, however small, and would shuffle the
    whole table. This semi join allows the broadcast, and its result can replace the table in such
    a join.
    """
    return join_skewed(table, batch.select(*keys).distinct(), keys, "left_semi")


def filter_join_null_safe(
    left: DataFrame, right: DataFrame, columns: Sequence[str], how: str
) -> DataFrame:
    """Perform a semi or anti join on ``columns`` using null-safe equality."""
    renamed = right.select(*(col(name).alias(f"other_{name}") for name in columns))
    join_conditions = [col(name).eqNullSafe(col(f"other_{name}")) for name in columns]
    return left.join(renamed, join_conditions, how)


def block_index(position: str | Column, block_rows: int) -> Column:
    """Return the block index of ``position``, with ``block_rows`` consecutive positions per block."""
    return call_function("div", position, lit(block_rows))


def with_running_aggregates(
    df: DataFrame,
    group_col: str,
    position_col: str,
    *,
    sums: Mapping[str, Column] | None = None,
    latest: Mapping[str, Column] | None = None,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add running aggregates over the preceding rows of each group, excluding the current row.

    Positions must be unique within a group. ``sums`` are running totals starting at 0; ``latest``
    are the last non-null values. A plain window would sort a whole group in one task. Instead,
    each window covers one block of positions, and a summary with one row per block carries the
    values across blocks.
    """
    sums, latest = sums or {}, latest or {}
    with_blocks = df.withColumn("block", block_index(position_col, block_rows))
    block_summary = with_blocks.groupBy(group_col, "block").agg(
        *(F.sum(value).alias(name) for name, value in sums.items()),
        *(
            max_by(value, when(value.isNotNull(), col(position_col))).alias(name)
            for name, value in latest.items()
        ),
    )
    preceding_window = Window.rowsBetween(Window.unboundedPreceding, -1)
    preceding_blocks = preceding_window.partitionBy(group_col).orderBy("block")
    block_carryover = block_summary.select(
        group_col,
        "block",
        struct(
            *(F.sum(name).over(preceding_blocks).alias(name) for name in sums),
            *(
                last(name, ignorenulls=True).over(preceding_blocks).alias(name)
                for name in latest
            ),
        ).alias("carried"),
    )
    preceding_rows = preceding_window.partitionBy(group_col, "block").orderBy(
        position_col
    )
    totals = {
        name: zeroifnull(F.sum(value).over(preceding_rows))
        + zeroifnull(f"carried.{name}")
        for name, value in sums.items()
    }
    last_values = {
        name: coalesce(
            last(value, ignorenulls=True).over(preceding_rows), f"carried.{name}"
        )
        for name, value in latest.items()
    }
    joined = with_blocks.join(block_carryover, [group_col, "block"])
    return joined.withColumns(totals | last_values).drop("block", "carried")
