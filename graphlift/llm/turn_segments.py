"""Split long conversations into segments so that no single task has to process an entire one.

Boundaries are based on row counts, not turn numbers, which may be sparse, null or all equal.
"""

from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from graphlift.operators.frames import join_skewed
from graphlift.storage.scratch import ScratchTable

SEGMENT_TURNS = 100_000
SEGMENT_KEY = ["conv_id", "segment"]


class Segments(NamedTuple):
    """The turns of unsplit conversations (``whole``) and of split ones (``cut``), if any.

    ``cut`` has a ``segment`` number, which increases within a conversation but may have gaps.
    """

    whole: DataFrame
    cut: DataFrame | None


def split_long_conversations(
    turns: DataFrame, segment_turns: int = SEGMENT_TURNS
) -> Segments:
    """Split each ``conv_id`` with over ``segment_turns`` rows into segments of about that size.

    Segments are range-partitioned by ``order``. Rows with a null ``order`` do not count as turns
    and are kept only in unsplit conversations.
    """
    table, length = ScratchTable(), col("length")
    lengths = turns.groupBy("conv_id").agg(count("order").alias("length"))
    long_convs = table.save(
        lengths.dropna().filter(length > segment_turns), turns=F.sum(length)
    )
    if not table.metrics["turns"]:
        return Segments(turns, None)
    staging = ScratchTable()
    long_turns = turns.join(long_convs, "conv_id", "left_semi").dropna(subset="order")
    # A persisted row ID lets a boundary fall between duplicates and keeps it stable across retries.
    with_row_ids = staging.save(
        long_turns.withColumn("copy", monotonically_increasing_id())
    )
    num_partitions = ceil(table.metrics["turns"] / segment_turns)
    partitioned = with_row_ids.repartitionByRange(
        num_partitions, "conv_id", "order", "copy"
    )
    segmented = staging.save(
        partitioned.withColumn("segment", spark_partition_id()).drop("copy")
    )
    return Segments(turns.join(long_convs, "conv_id", "left_anti"), segmented)


def number_turns(turns: DataFrame, segment_turns: int = SEGMENT_TURNS) -> DataFrame:
    """Replace each turn's ``order`` with its 1-based row number within the conversation.

    Rows with a null ``conv_id`` are dropped, and ties get consecutive numbers.
    """

    def row_number_within(*keys: str) -> Column:
        return (
            row_number().over(Window.partitionBy(*keys).orderBy("order")).cast("long")
        )

    unsplit, segmented = split_long_conversations(
        turns.dropna(subset="conv_id"), segment_turns
    )
    numbered = unsplit.withColumn("order", row_number_within("conv_id"))
    if segmented is None:
        return numbered
    offset = F.sum("count").over(
        Window.partitionBy("conv_id").orderBy("segment")
    ) - col("count")
    offsets = (
        segmented.groupBy(SEGMENT_KEY)
        .count()
        .select(*SEGMENT_KEY, offset.alias("before"))
    )
    joined = join_skewed(segmented, offsets, SEGMENT_KEY)
    numbered_segments = joined.withColumn(
        "order", col("before") + row_number_within(*SEGMENT_KEY)
    )
    return numbered.unionByName(numbered_segments.select(numbered.columns))
