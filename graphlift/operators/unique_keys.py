"""Discover the minimal column sets that uniquely identify a table's distinct rows.

The columns on which two rows match form an agree set, and no subset of it can be a key. Candidate
keys are the minimal sets not yet ruled out this way. Each pass validates all candidates at once;
those that fail yield new agree sets and are extended by one column. Progressively larger samples
supply the first agree sets, so obvious non-keys never cost a full scan. Rows can only be duplicates
on a set if they are duplicates on its subsets, so each level reads only the previous level's duplicates.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import replace
from functools import cache, partial
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    count,
    element_at,
    get,
    inline,
    lit,
    map_entries,
    row_number,
    sha2,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import MapType

from graphlift.concurrency import run_concurrently
from graphlift.functions.literals import lexical_form
from graphlift.model import Database, Table
from graphlift.operators.frames import constant_array, create_local_df, union_all
from graphlift.operators.twins import ROWS_PER_TASK, find_duplicate_candidates
from graphlift.storage.scratch import ScratchTable, materialize, scratch_scope

SAMPLE_ROWS = 20_000
# Rows are replicated once per column set to check, as long as the total stays within this limit.
COPIED_ROWS = 500_000

KEYS_SCHEMA = (
    "table_name string, key_columns array<string>, has_nulls boolean, proposed boolean"
)

_PAIRS_PER_SET = 16
# Growth factor between samples. A set that is unique in one sample has few duplicates in the next.
_SAMPLE_GROWTH = 50
# A value that occurs at most this many times in a sample may still be rare in the full table.
_CHANCE_REPEATS = 8
# Maximum fraction of a table's rows that one partition key should send to a single task.
_TASK_SHARE = 0.01
_SETS = "array<struct<number: int, chosen: array<boolean>>>"

# A set of column indices.
_ColumnSet = frozenset[int]


class UniqueKey(NamedTuple):
    """A minimal unique key, with its ``columns`` in table order and whether any contains nulls."""

    columns: tuple[str, ...]
    has_nulls: bool


def minimal_keys(
    table: Table, max_size: int | None = None, sample_rows: int = SAMPLE_ROWS
) -> list[UniqueKey]:
    """Return all minimal unique keys of a table, ordered by size and then by column position.

    Rows are deduplicated first. Null equals only null, NaN equals NaN, and negative zero equals zero.
    Declared keys are ignored, and an empty table has no keys. The result is exact regardless of
    ``sample_rows``. A wide table can have very many keys; ``max_size`` limits the columns per key.
    """
    with scratch_scope():
        staged = ScratchTable()
        columns = table.cells.columns
        non_null_counts = {f"filled_{name}": count(name) for name in columns}
        df = staged.save(
            _normalize_map_columns(table.cells).distinct(),
            size=count(lit(1)),
            **non_null_counts,
        )
        if not (row_count := staged.metrics["size"]):
            return []
        search = _KeySearch(len(columns), max_size or len(columns))
        search.learn_from(
            _sample(df.sample(min(2 * sample_rows / row_count, 1.0), 1), sample_rows)
        )
        sample_size = sample_rows * _SAMPLE_GROWTH
        while 0 < sample_size < row_count / 2:
            search.check_on(
                materialize(df.sample(sample_size / row_count, seed=0)), sample_size
            )
            sample_size *= _SAMPLE_GROWTH
        search.check_on(df, row_count)
    names = list(table.types)
    has_nulls = [staged.metrics[name] < row_count for name in non_null_counts]
    return [
        UniqueKey(tuple(names[i] for i in key), any(has_nulls[i] for i in key))
        for key in sorted(
            map(sorted, search.candidates), key=lambda key: (len(key), key)
        )
    ]


def propose_key(keys: Iterable[UniqueKey]) -> tuple[str, ...]:
    """Return the first of a table's :func:`minimal_keys` without nulls, or an empty tuple."""
    return next((key.columns for key in keys if not key.has_nulls), ())


def discover_keys(database: Database, max_size: int | None = None) -> DataFrame:
    """Return the :func:`minimal_keys` of every table, flagging the ``proposed`` primary key."""
    keys_per_table = run_concurrently(
        database.spark, *(partial(minimal_keys, table, max_size) for table in database)
    )
    rows = [
        (table.name, *key, key.columns == propose_key(keys))
        for table, keys in zip(database, keys_per_table)
        for key in keys
    ]
    return create_local_df(database.spark, rows, KEYS_SCHEMA)


def with_proposed_key(table: Table, max_size: int | None = None) -> Table:
    """Assign the proposed key, if any, to a table without a primary key and deduplicate on it."""
    if table.primary_key or not (key := propose_key(minimal_keys(table, max_size))):
        return table
    key_columns = [
        name
        for name, source_name in zip(table.cells.columns, table.types)
        if source_name in key
    ]
    deduplicated = table.cells.dropDuplicates(key_columns).toDF(*table.types)
    return replace(table, rows=deduplicated, primary_key=key)


class _DuplicateCandidates(NamedTuple):
    """All possible duplicates on ``columns``: the ``rows`` tagged with the set ID ``number``."""

    size: int
    number: int
    columns: _ColumnSet
    rows: DataFrame


class _KeySearch:
    """Track :attr:`candidates`, the minimal column sets with no duplicates found so far."""

    def __init__(self, num_columns: int, max_size: int):
        self._positions = range(num_columns)
        self._max_size = max_size
        self.candidates = {frozenset([i]) for i in self._positions}
        self._sample: Sequence[tuple] = ()

    def rule_out(self, agree_set: _ColumnSet) -> None:
        """Prune and extend the candidates, given two distinct rows that match on exactly ``agree_set``."""
        failed = {cols for cols in self.candidates if cols <= agree_set}
        remaining = self.candidates - failed
        differing = [i for i in self._positions if i not in agree_set]
        extended = {
            cols | {i}
            for cols in failed
            if len(cols) < self._max_size
            for i in differing
        }
        self.candidates = remaining | {
            new for new in extended if not any(old <= new for old in remaining)
        }

    def learn_from(self, sample: Sequence[tuple]) -> None:
        """Refine the candidates until all are unique in a local sample of distinct rows."""
        self._sample = sample
        validated: set[_ColumnSet] = set()
        while pending := self.candidates - validated:
            candidate, seen = min(pending, key=len), {}
            for key, row in zip(map(itemgetter(*candidate), sample), sample):
                if (first_row := seen.setdefault(key, row)) is not row:
                    self.rule_out(
                        frozenset(i for i in self._positions if row[i] == first_row[i])
                    )
                    break
            else:
                validated.add(candidate)

    def check_on(self, rows: DataFrame, size: int) -> None:
        """Refine the candidates level by level until all are unique in ``rows`` (about ``size`` rows)."""
        known = [
            _DuplicateCandidates(
                size, 0, frozenset(), rows.withColumn("number", lit(0))
            )
        ]
        set_ids: dict[_ColumnSet, int] = {}
        while pending := self.candidates - set_ids.keys():
            set_ids |= {
                cols: set_id for set_id, cols in enumerate(pending, len(set_ids) + 1)
            }
            duplicates = materialize(self._twins(pending, set_ids, known, rows.columns))
            agree_sets = _compute_agree_sets(duplicates, rows.columns).collect()
            counts = {agree_set.number: agree_set.size for agree_set in agree_sets}
            failed = (cols for cols in pending if set_ids[cols] in counts)
            known += [
                _DuplicateCandidates(
                    counts[set_ids[cols]], set_ids[cols], cols, duplicates
                )
                for cols in failed
            ]
            for agree_set in agree_sets:
                self.rule_out(
                    frozenset(
                        i for i, is_equal in enumerate(agree_set.same) if is_equal
                    )
                )

    def _twins(
        self,
        pending: Iterable[_ColumnSet],
        set_ids: dict[_ColumnSet, int],
        known: Sequence[_DuplicateCandidates],
        columns: Sequence[str],
    ) -> DataFrame:
        """Find each set's possible duplicates, tagged by ``number``, scanning its smallest known base."""
        sets_by_base = defaultdict(list)
        to_replicate = {}
        results = []
        for cols in pending:
            base = min(
                (entry for entry in known if entry.columns <= cols),
                key=itemgetter(0, 1),
            )
            sets_by_base[base].append(cols)
        is_balanced = cache(partial(self._spreads, known[0].size))
        for base, column_sets in sets_by_base.items():
            if base.size * len(column_sets) <= COPIED_ROWS:
                to_replicate |= dict.fromkeys(column_sets, base)
            else:
                base_df = base.rows.filter(col("number") == base.number).select(
                    *columns
                )
                group_set_ids = {cols: set_ids[cols] for cols in column_sets}
                results.append(
                    find_duplicate_candidates(
                        base_df, base.size, group_set_ids, is_balanced
                    )
                )
        if to_replicate:
            results.append(
                _filter_duplicate_hashes(self._dealt(to_replicate, set_ids), columns)
            )
        masks = [[i in cols for i in self._positions] for cols in set_ids]
        mask = element_at(constant_array(masks, "array<boolean>"), col("number"))
        return union_all(results).withColumn("chosen", mask)

    def _spreads(self, size: int, columns: _ColumnSet) -> bool:
        """Estimate from the sample whether partitioning ``size`` rows by ``columns`` has acceptable skew."""
        if not self._sample:
            return size <= ROWS_PER_TASK
        max_frequency = max(Counter(map(itemgetter(*columns), self._sample)).values())
        max_fraction = min(ROWS_PER_TASK / size, _TASK_SHARE)
        return max_frequency <= max(len(self._sample) * max_fraction, _CHANCE_REPEATS)

    def _dealt(
        self,
        bases: dict[_ColumnSet, _DuplicateCandidates],
        set_ids: dict[_ColumnSet, int],
    ) -> DataFrame:
        """Replicate the base rows for each set, adding its ID (``number``) and column mask (``chosen``)."""
        sets_by_df = defaultdict(lambda: [[] for _ in range(len(set_ids))])
        for cols, base in bases.items():
            mask = [i in cols for i in self._positions]
            sets_by_df[base.rows][base.number].append(
                {"number": set_ids[cols], "chosen": mask}
            )
        return union_all(
            df.select(
                *df.drop("number", "chosen").columns,
                inline(get(constant_array(sets_by_base, _SETS), col("number"))),
            )
            for df, sets_by_base in sets_by_df.items()
        )


def _normalize_map_columns(df: DataFrame) -> DataFrame:
    map_columns = (
        field.name for field in df.schema if isinstance(field.dataType, MapType)
    )
    return df.withColumns({name: sort_array(map_entries(name)) for name in map_columns})


def _sample(rows: DataFrame, size: int) -> list[tuple]:
    """Collect up to ``size`` dictionary-encoded rows, hashing cells with SHA-256 to bound row size."""
    digests = (
        sha2(lexical_form(col(field.name), field.dataType), 256)
        for field in rows.schema
    )
    sample = rows.limit(size).select(*digests).toDF(*rows.columns).toArrow()
    codes = (
        column.combine_chunks().dictionary_encode().indices for column in sample.columns
    )
    return list(set(zip(*(column.to_pylist() for column in codes))))


def _mask_unselected(values: Iterable[Column]) -> list[Column]:
    return [when(get("chosen", i), value) for i, value in enumerate(values)]


def _filter_duplicate_hashes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows whose selected columns hash to the same value as another row's. Only hashes are shuffled."""
    hashed = df.withColumn(
        "hash", xxhash64("number", *_mask_unselected(map(xxhash64, columns)))
    )
    duplicate_hashes = (
        hashed.groupBy("hash").count().filter(col("count") > 1).select("hash")
    )
    return hashed.join(materialize(duplicate_hashes), "hash", "left_semi").drop("hash")


def _compute_agree_sets(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the duplicate count (``size``) and largest agree sets (``same``) of each non-unique set."""
    row = struct(*columns)
    groups = df.groupBy("number", *_mask_unselected(map(col, columns))).agg(
        count("*").alias("size"), F.min(row).alias("one"), F.max(row).alias("other")
    )
    agree_mask = array(
        [col(f"one.{name}").eqNullSafe(col(f"other.{name}")) for name in columns]
    )
    pairs = groups.filter("size > 1").withColumn("same", agree_mask)
    agree_sets = pairs.groupBy("number", "same").agg(F.sum("size").alias("size"))
    set_window = Window.partitionBy("number")
    rank_window = set_window.orderBy(F.size(array_remove("same", True)), "same")
    ranked = agree_sets.withColumns(
        {
            "size": F.sum("size").over(set_window),
            "place": row_number().over(rank_window),
        }
    )
    return ranked.filter(col("place") <= _PAIRS_PER_SET)
