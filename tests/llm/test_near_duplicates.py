"""Tests for near-duplicate detection against exact all-pairs Jaccard similarity."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from graphlift.llm import near_duplicates, queries, queries_sql
from graphlift.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from graphlift.llm.odd_sketches import SketchConfig
from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    whitespace_tokenize,
)
from tests.support import assert_matches_sql, assert_rows, make_df, settings


def shingles(text, size):
    words = whitespace_tokenize(text)
    return {
        tuple(words[n : n + size])
        for n in range(max(bool(words), len(words) - size + 1))
    }


def exact_groups(texts, size):
    sets, component_ids = [shingles(text, size) for text in texts], list(
        range(len(texts))
    )
    for a, b in combinations(range(len(texts)), 2):
        if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b]) > 0:
            low, high = sorted((component_ids[a], component_ids[b]))
            component_ids = [
                low if component == high else component for component in component_ids
            ]
    return [
        (n, len(sets[n]), component_ids[n], component_ids[n] == n)
        for n in range(len(texts))
    ]


def make_near_duplicates(seed, count, max_edits, drifting=False):
    """Yield copies of one text with random words replaced. Edits accumulate if ``drifting``."""
    rng = random.Random(seed)
    base = random_words(seed, 100)
    for copy_index in range(count):
        words = base if drifting else list(base)
        for position in rng.sample(range(100), rng.randint(0, max_edits)):
            words[position] = f"new{copy_index}.{position}"
        yield " ".join(words)


@pytest.mark.parametrize(("size", "slice_docs"), [(2, 128), (2, 5), (5, 128)])
def test_near_threshold_clusters_and_chains_match_exact_groups(spark, size, slice_docs):
    texts = [
        *make_near_duplicates(1, 150, 9),
        *make_near_duplicates(2, 60, 4, drifting=True),
        *make_near_duplicates(3, 40, 2),
    ]
    texts += [
        " ".join(random_words(4, 60) + random_words(100 + n, 15)) for n in range(50)
    ]
    random.Random(0).shuffle(texts)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "97"}):
        groups = near_duplicate_groups(
            documents(spark, texts), SketchConfig(size), slice_docs
        )
    assert_rows(groups, exact_groups(texts, size))


def test_tile_rows_scale_linearly_with_templated_documents(spark, monkeypatch):
    def links_in_tiles_spy(tiled, *args):
        row_counts.append(tiled.count())
        return links_in_tiles(tiled, *args)

    row_counts = []
    links_in_tiles = near_duplicates._links_in_tiles
    monkeypatch.setattr(near_duplicates, "_links_in_tiles", links_in_tiles_spy)
    for count in (400, 800):
        # Every other text has a near duplicate; only the suffix separates the pair from the rest.
        suffixes = [
            random_words(100 + n // 3 * 2 + (n % 3 > 0), 12) + [f"end{n}"]
            for n in range(count)
        ]
        texts = [" ".join(random_words(4, 70) + suffix) for suffix in suffixes]
        groups = near_duplicate_groups(
            documents(spark, texts), SketchConfig(2), slice_docs=8
        )
        assert_rows(groups, exact_groups(texts, 2))
    assert row_counts[1] < 2.3 * row_counts[0] and row_counts[1] < 30 * len(texts)


def test_links_pairs_at_threshold_but_not_below(spark):
    texts = []
    for pair in range(400):
        words = [f"p{pair}w{n}" for n in range(101)]
        texts += [" ".join(words), " ".join(words[: 81 - pair % 2]).upper()]
    groups = near_duplicate_groups(documents(spark, texts), SketchConfig(2))
    assert_rows(groups.filter("NOT kept").select("doc_id"), zip(range(1, 800, 4)))


@pytest.mark.parametrize(
    ("shared", "tolerance"), [(990, 0.01), (950, 0.02), (800, 0.04)]
)
def test_odd_sketch_error_decreases_as_similarity_increases(shared, tolerance):
    config = SketchConfig(1)
    texts = [
        " ".join(f"{p}.{n}" for n in range(k))
        for p in range(100)
        for k in (1000, shared)
    ]
    sketches = config.describe(pa.array(texts, pa.large_string())).field("sketch")
    bits = sketches.flatten().to_numpy().view(np.uint64).reshape(100, 2, -1)
    distances = np.bitwise_count(bits[:, 0] ^ bits[:, 1]).sum(axis=1)
    errors = config.similarity(distances) - shared / 1000
    assert np.sqrt(np.square(errors).mean()) < tolerance
    assert distances.max() <= config.distance(deviations=4)


def test_edge_case_texts_match_exact_groups(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "X",
        "x x",
        "x x x",
        "again and again and again",
    ]
    assert_rows(near_duplicate_groups(documents(spark, texts)), exact_groups(texts, 5))


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    retained = [(1, "a b", "de", None), (3, None, None, None), (4, None, None, None)]
    retained += [(None, "a b", None, None)] * 2
    dropped = [
        (1, "a b", "de", None),
        (1, "c d", "de", None),
        (2, "A  B"),
        (2, "A  B"),
        (5, "c d"),
    ]
    docs = make_df(spark, DOCUMENTS_SCHEMA, dropped + retained).select(
        lit(0).alias("kept"), "*"
    )
    result = drop_near_duplicates(docs.withColumns(dict.fromkeys(("n", "row"), lit(7))))
    assert result.columns == [*docs.columns, "n", "row"]
    assert_rows(result, [(0, *row, 7, 7) for row in retained])


def test_rows_with_same_id_belong_to_same_component(spark):
    docs = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(1, "one"), (2, "two"), (7, "one"), (7, "two"), (None, "one")],
    )
    groups = near_duplicate_groups(docs).select("doc_id", "component_id")
    assert_rows(groups, [(1, 1), (2, 1), (7, 1), (7, 1), (None, None)])


def test_empty_input_returns_no_rows(spark):
    assert_rows(drop_near_duplicates(documents(spark, [])), [])


def test_sample_data_groups_match_all_pairs_sql(spark, data_dir, duck):
    result = queries.group_near_duplicates(spark, data_dir)
    assert_matches_sql(result, duck, queries_sql.NEAR_DUPLICATE_GROUPS)
