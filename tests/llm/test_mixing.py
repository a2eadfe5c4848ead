"""Tests for source mixing: per-source targets and sampling accuracy."""

import math
import random
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import pytest
from pyspark.sql.functions import lit, pmod, xxhash64

from graphlift.llm import queries, queries_sql
from graphlift.llm.frames import rank_within
from graphlift.llm.mixing import mix, named_weights, plan_mix, round_robin_weights
from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    whitespace_tokenize,
)
from tests.support import (
    assert_matches_sql,
    assert_rows,
    make_df,
    collect_rows,
    settings,
)

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def make_corpus(spark, sizes: dict):
    rows = [(source, size) for source, doc_sizes in sizes.items() for size in doc_sizes]
    docs = [(n, "w " * size, None, source) for n, (source, size) in enumerate(rows)]
    return make_df(spark, DOCUMENTS_SCHEMA, docs)


def systematic_sample_counts(offset: float, rate: float, count: int) -> list[int]:
    prefix_sums = accumulate([rate] * count, initial=offset)
    return [
        math.floor(after) - math.floor(before)
        for before, after in pairwise(prefix_sums)
    ]


def test_excess_budget_is_redistributed_until_no_source_exceeds_cap(spark):
    docs = make_corpus(
        spark, {"B": [10], "a": [10] * 3, "é": [10] * 10, None: [10] * 6}
    )
    plan = plan_mix(docs, round_robin_weights([5, 2, 1]), budget=1.5)
    totals = plan.groupBy("source", "source_size", "target").sum("taken")
    expected = [("B", 10, 20), ("a", 30, 60), ("é", 100, 100), (None, 60, 120)]
    assert_rows(totals, [(*row, row[2]) for row in expected])


def test_skewed_source_meets_target_regardless_of_partitioning(spark):
    rng = random.Random(0)
    sizes = {
        name: [rng.randrange(60) for _ in range(n)]
        for name, n in (("hot", 900), ("b", 300))
    }
    docs = make_corpus(spark, sizes)
    weights = named_weights({"hot": 1, "b": 1})
    plan = plan_mix(docs, weights, budget=0.8).collect()
    for source, expected_copies in (("hot", {0, 1}), ("b", {1, 2})):
        source_rows = [row for row in plan if row.source == source]
        assert {row.copies for row in source_rows} == expected_copies
        assert abs(sum(row.taken for row in source_rows) - source_rows[0].target) < 60
    with settings(spark, NO_COALESCE_SETTINGS):
        assert_rows(
            plan_mix(docs.repartition(7), weights, budget=0.8), map(tuple, plan)
        )


def test_small_documents_offset_sampling_error_of_large_document(spark):
    docs = make_corpus(spark, {"a": [300] + [7] * 100, "unnamed": [1000]})
    plan = plan_mix(docs, named_weights({"a": 1}), budget=0.25)
    sampled_sizes = dict(collect_rows(plan.groupBy("source").sum("taken")))
    assert abs(sampled_sizes["a"] - 500) < 7 and sampled_sizes["unnamed"] == 0


@pytest.mark.parametrize("sizeable_share", [1, 0.04])
def test_sampling_matches_sequential_prefix_sum(spark, sizeable_share):
    sizes = {"a": [900, 700, *range(80, 0, -1)], "b": list(range(150, 0, -1))}
    docs = make_corpus(spark, sizes)
    plan = plan_mix(
        docs, named_weights({"a": 4, "b": 5}), 0.93, sizeable_share=sizeable_share
    )
    offset = pmod(xxhash64("source", lit(0)), lit(2**30)) / 2**30
    expected = []
    for source, target, start in collect_rows(
        plan.select("source", "target", offset).distinct()
    ):
        doc_sizes = sizes[source]
        large = [size for size in doc_sizes if size > sizeable_share * sum(doc_sizes)]
        large_copies = systematic_sample_counts(
            start, target / sum(doc_sizes), len(large)
        )
        rate = (target - math.sumprod(large_copies, large)) / (
            sum(doc_sizes) - sum(large)
        )
        copies = (
            large_copies
            + systematic_sample_counts(start, rate, len(doc_sizes))[len(large) :]
        )
        expected += [(source, *pair) for pair in zip(doc_sizes, copies)]
    assert_rows(plan.select("source", "size", "copies"), expected)


def test_edge_case_and_duplicate_rows_are_planned_and_mixed(spark):
    rows = [(n, text, None, "a") for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(None, "no id", None, None)] * 2 + [
        (None, "other", None, None),
        (3, "x", None, "a"),
    ]
    docs = make_df(spark, DOCUMENTS_SCHEMA, [*rows, (99, None, None, "wordless")])
    docs = docs.withColumns(
        dict.fromkeys(("size", "copies", "rank", "epoch"), lit("own"))
    )
    expected = [(row[0], len(whitespace_tokenize(row[1])), 2) for row in rows] + [
        (99, 0, 0)
    ]
    plan = plan_mix(docs, round_robin_weights([1]), budget=5)
    assert_rows(plan.select("doc_id", "size", "copies"), expected)
    mixed = mix(docs, round_robin_weights([1]), budget=5)
    assert_rows(
        mixed, [(*row, "own", "own", "own", epoch) for row in rows for epoch in (1, 2)]
    )


def test_empty_input_returns_empty_mix(spark):
    assert_rows(mix(documents(spark, []), round_robin_weights([1])), [])


def test_ranks_are_contiguous_across_partitions(spark):
    rows = [(None if n % 3 else "a", -n) for n in range(300)]
    with settings(spark, NO_COALESCE_SETTINGS):
        ranked = rank_within(
            make_df(spark, "key string, value int", rows), ["key"], ["value"]
        )
    expected = [
        (*row, sum(k == row[0] and v < row[1] for k, v in rows)) for row in rows
    ]
    assert_rows(ranked, expected)


def test_sample_data_sources_meet_targets_within_tolerance(spark, data_dir, duck):
    result = queries.mix_sources(spark, data_dir)
    targets = result.select("doc_id", "size", "source_size", "target")
    assert_matches_sql(targets, duck, queries_sql.SOURCE_TARGETS)
    sampled_sizes = Counter()
    rows_by_source = defaultdict(list)
    for row in result.collect():
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_sizes[row.source] += row.taken
        rows_by_source[row.source].append(row)
    for source, (first, *_) in rows_by_source.items():
        assert abs(sampled_sizes[source] - first.target) <= 0.04 * first.source_size
