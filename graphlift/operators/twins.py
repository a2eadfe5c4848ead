"""Detect duplicate rows across many column sets at once.

Rows that match on a column set also match on any subset of it. A single shuffle on such a subset,
the pivot, therefore covers every set that contains it, and each task checks those sets locally.
"""

import sys
from collections import Counter
from collections.abc import Callable, Collection, Iterator, Mapping
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, explode, lit, xxhash64
from pyspark.sql.types import NumericType

from graphlift.operators.frames import broadcast_if_small, union_all

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROWS_PER_TASK = 500_000

# A set of column indices.
ColumnSet = frozenset[int]


def find_duplicate_candidates(
    df: DataFrame,
    row_count: int,
    set_ids: Mapping[ColumnSet, int],
    is_balanced: Callable[[ColumnSet], bool],
) -> DataFrame:
    """Return each row once per column set on which it may be a duplicate, with the set ID in ``number``.

    Only hashes are compared, so there are no false negatives, but the caller must verify matches.
    ``is_balanced`` checks whether partitioning by the given columns keeps skew acceptable.
    """
    row_hash = xxhash64(*map(xxhash64, df.columns)).alias("row_hash")
    num_partitions = max(
        ceil(row_count / ROWS_PER_TASK), df.sparkSession.sparkContext.defaultParallelism
    )
    # Leave numeric columns unhashed, as they take less space than their hashes.
    compact_cols = [
        (
            col(field.name)
            if isinstance(field.dataType, NumericType)
            else xxhash64(field.name)
        )
        for field in df.schema
    ]

    def find_for_pivot(
        pivot: ColumnSet, column_sets: Collection[ColumnSet]
    ) -> DataFrame:
        indices = sorted(frozenset().union(*column_sets))
        partition_key = xxhash64(*(xxhash64(f"cell{i}") for i in sorted(pivot)))
        indices_by_set = {
            set_ids[cols]: [indices.index(i) for i in cols] for cols in column_sets
        }
        return (
            df.select(row_hash, *(compact_cols[i].alias(f"cell{i}") for i in indices))
            .repartition(num_partitions, partition_key)
            .sortWithinPartitions(partition_key)
            .select(
                partition_key,
                "row_hash",
                *(xxhash64(lit(i), f"cell{i}") for i in indices),
            )
            .toDF("group", "row_hash", *(f"hash{i}" for i in indices))
            .mapInArrow(
                partial(_find_repeated_hashes, indices_by_set),
                "row_hash bigint, number int",
            )
        )

    matches = union_all(
        find_for_pivot(*group) for group in _group_by_pivot(set_ids, is_balanced)
    )
    sets_by_hash = broadcast_if_small(
        matches.groupBy("row_hash").agg(collect_set("number").alias("numbers"))
    )
    candidates = df.select("*", row_hash).join(sets_by_hash, "row_hash")
    return candidates.select(*df.columns, explode("numbers").alias("number"))


def _group_by_pivot(
    column_sets: Collection[ColumnSet], is_balanced: Callable[[ColumnSet], bool]
) -> Iterator[tuple[ColumnSet, list[ColumnSet]]]:
    """Greedily group column sets by pivot, extending each pivot until its partitions are balanced."""
    remaining = sorted(column_sets, key=sorted)
    while remaining:
        pivot, covered = frozenset(), remaining
        while counts := Counter(i for cols in covered for i in sorted(cols - pivot)):
            pivot |= {max(counts, key=lambda i: (is_balanced(pivot | {i}), counts[i]))}
            covered = [cols for cols in covered if pivot <= cols]
            if is_balanced(pivot):
                break
        yield pivot, covered
        remaining = [cols for cols in remaining if not pivot <= cols]


def _align_batches_to_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rechunk batches sorted by their first column into column arrays that never split a group."""
    buffer = []
    for batch in filter(len, batches):
        columns = np.stack([column.to_numpy() for column in batch.columns])
        if last_group_start := np.searchsorted(columns[0], columns[0, -1]):
            yield np.hstack([*buffer, columns[:, :last_group_start]])
            buffer = []
        buffer.append(columns[:, last_group_start:])
    if buffer:
        yield np.hstack(buffer)


def _find_repeated_hashes(
    places: Mapping[int, list[int]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for columns in _align_batches_to_groups(batches):
        row_hashes, cell_hashes = columns[1], columns[2:]
        for set_id, indices in places.items():
            key_hashes = np.bitwise_xor.reduce(cell_hashes[indices])
            sorted_hashes = np.sort(key_hashes)
            if (
                duplicate_hashes := sorted_hashes[1:][
                    sorted_hashes[1:] == sorted_hashes[:-1]
                ]
            ).size:
                matches = row_hashes[np.isin(key_hashes, duplicate_hashes)]
                set_ids = np.full(matches.size, set_id, np.int32)
                yield pa.record_batch({"row_hash": matches, "number": set_ids})
