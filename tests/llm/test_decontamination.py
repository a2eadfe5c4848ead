"""Tests for benchmark contamination detection, checked against a brute-force search."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from graphlift.llm import queries, queries_sql
from graphlift.llm.decontamination import decontaminate, find_overlaps
from graphlift.llm.suffix_array import SuffixArray
from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    get_executed_plan,
    random_words,
)
from tests.support import assert_matches_sql, assert_rows, make_df

BENCHMARK_SCHEMA = "item_id bigint, text string"


def tokenize_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def find_all_matches(doc, item, window):
    for start in range(len(doc)):
        for item_start in range(len(item)):
            if start and item_start and doc[start - 1] == item[item_start - 1]:
                continue
            pairs = list(zip(doc[start:], item[item_start:]))
            length = next((n for n, (a, b) in enumerate(pairs) if a != b), len(pairs))
            if length >= min(window, len(item)):
                yield start, length, item_start


@settings(deadline=None)
@given(st.lists(st.sampled_from([0, 1, 2, 1 << 21]), max_size=60), st.integers(1, 70))
def test_suffixes_are_sorted_to_requested_depth(tokens, depth):
    tokens = [*tokens, 0]
    order = SuffixArray(np.array(tokens), depth).order.tolist()
    prefixes = [(tokens[start:] + [0] * depth)[:depth] for start in order]
    assert sorted(order) == list(range(len(tokens))) and prefixes == sorted(prefixes)


@settings(deadline=None)
@given(st.data(), st.sampled_from([3, 1 << 19, 1 << 30]), st.integers(1, 6))
def test_matches_are_independent_of_tokens_per_key(data, max_token, window):
    token_lists = st.lists(st.sampled_from([1, 2, max_token]), min_size=1, max_size=30)
    doc = [max_token, *data.draw(token_lists)]
    item = data.draw(token_lists)
    starts = np.arange(max(1, len(item) - window + 1))
    doc_offsets, item_offsets, lengths = SuffixArray(
        np.array([*doc, 0]), window
    ).longest_matches(
        np.array([*item, -1]), starts, np.full(len(starts), min(window, len(item)))
    )
    assert sorted(zip(doc_offsets, lengths, item_offsets)) == sorted(
        find_all_matches(doc, item, window)
    )


@pytest.mark.parametrize(
    ("shard_bytes", "broadcast_bytes"), [(1 << 20, 1 << 20), (1500, 100)]
)
def test_finds_all_maximal_matches_across_shard_and_block_sizes(
    spark, shard_bytes, broadcast_bytes
):
    rng = random.Random(0)
    texts = [random_words(seed, rng.randrange(50), vocabulary=3) for seed in range(40)]
    items = [
        random_words(100 + n, length, vocabulary=3)
        for n, length in enumerate([0, 3, 5, 9, 30, 30])
    ]
    expected = []
    for doc_id, doc in enumerate(texts):
        matches = sorted(
            (start, length, str(item_id), item_start)
            for item_id, item in enumerate(items, 7)
            for start, length, item_start in find_all_matches(doc, item, 5)
        )
        matched_offsets = {
            start + n for start, length, *_ in matches for n in range(length)
        }
        item_ids = tuple(sorted({match[2] for match in matches}))
        expected.append(
            (
                doc_id,
                len(doc),
                tuple(matches),
                len(matched_offsets),
                item_ids,
                bool(matched_offsets),
            )
        )
    docs_df = documents(spark, map(" ".join, texts))
    benchmark_df = make_df(spark, BENCHMARK_SCHEMA, enumerate(map(" ".join, items), 7))
    overlaps_df = find_overlaps(docs_df, benchmark_df, 5, shard_bytes, broadcast_bytes)
    assert_rows(overlaps_df.drop("text", "lang", "source"), expected)


def test_matches_ignore_case_and_punctuation_and_do_not_span_documents(spark):
    item = [*random_words(1, 11), "É"]
    texts = [
        "before " + ",\n".join(item[1:11]).upper() + "!",
        " ".join(item[:9]),
        " ".join(item[9:]),
        " ".join(item[2:]).lower(),
    ]
    benchmark_df = make_df(spark, BENCHMARK_SCHEMA, [(1, " ".join(item))])
    overlaps_df = find_overlaps(documents(spark, texts).coalesce(1), benchmark_df)
    assert_rows(
        overlaps_df.select("doc_id", "n_hit"), [(0, 10), (1, 0), (2, 0), (3, 0)]
    )
    assert "Exchange" not in get_executed_plan(overlaps_df)


def test_handles_edge_case_texts_and_benchmark_items(spark):
    items = [
        (1, None),
        (2, "?!"),
        (None, "x"),
        (3, "again and " * 6),
        (3, "again and " * 6),
    ]
    overlaps_df = find_overlaps(
        documents(spark, EDGE_CASE_TEXTS), make_df(spark, BENCHMARK_SCHEMA, items)
    )
    hits = {"x": (1, ()), EDGE_CASE_TEXTS[-1]: (300_000, ("3",))}
    expected = [
        (len(tokenize_words(text)), *hits.get(text, (0, ())))
        for text in EDGE_CASE_TEXTS
    ]
    assert_rows(overlaps_df.select("n_words", "n_hit", "item_ids"), expected)


def test_decontaminate_preserves_clean_rows(spark):
    clean_rows = [
        (1, "fine", "en", "a"),
        (1, "fine", "en", "a"),
        (None, None, None, None),
    ]
    docs_df = make_df(
        spark, DOCUMENTS_SCHEMA, [*clean_rows, (1, "a leak"), (None, "Leak.")]
    )
    docs_df = docs_df.withColumns(
        dict.fromkeys(("matches", "contaminated", "row"), lit(True))
    )
    clean_df = decontaminate(docs_df, make_df(spark, BENCHMARK_SCHEMA, [(0, "leak")]))
    assert clean_df.columns == docs_df.columns
    assert_rows(clean_df, [(*row, True, True, True) for row in clean_rows])
    assert decontaminate(docs_df, make_df(spark, BENCHMARK_SCHEMA)).count() == 5
    assert_rows(
        decontaminate(
            docs_df.limit(0), make_df(spark, BENCHMARK_SCHEMA, [(0, "leak")])
        ),
        [],
    )


def test_sample_overlap_matches_sql_ngram_join(spark, data_dir, duck):
    result_df = queries.benchmark_overlap(spark, data_dir)
    assert_matches_sql(result_df, duck, queries_sql.BENCHMARK_OVERLAP)
