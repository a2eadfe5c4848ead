"""Tests for hard negative mining and spanning tree pruning, checked against brute-force scoring."""

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from graphlift.llm.anchor_tree import rescore, build_spanning_tree
from graphlift.llm.hard_negatives import MiningConfig, mine_hard_negatives, quantize
from tests.llm.sequential import expected_triplets
from tests.support import assert_rows, make_df

VECTORS_SCHEMA = "vec_id bigint, label int, vector array<bigint>"
ANCHOR_FILTER = "vec_id % 10 = 0"


def make_clustered_vectors(count: int, scale: int = 100, seed: int = 0) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(6, 8))[rng.integers(6, size=count)]
    return (scale * rng.normal(centroids, 0.03)).astype(int)


def run_mining(spark, rows, **settings):
    return mine_hard_negatives(
        make_df(spark, VECTORS_SCHEMA, rows),
        expr(ANCHOR_FILTER),
        MiningConfig(**settings),
    )


@pytest.mark.parametrize(
    ("scale", "sizes"),
    [
        (100, {}),
        (2, {"block_anchors": 9, "shard_rows": 70}),
        (10**5, {}),
        (3 * 10**8, {}),
    ],
    ids=["one block", "ties in many tiles", "beyond floats", "beyond doubles"],
)
def test_triplets_match_brute_force_scoring(spark, scale, sizes):
    rows = [
        (n - 50, n % 3, vector)
        for n, vector in enumerate(make_clustered_vectors(240, scale).tolist())
    ]
    expected = list(expected_triplets(rows, range(-50, 190, 10)))
    assert len(expected) > 300
    assert_rows(run_mining(spark, rows, **sizes), expected)


def test_pruning_skips_most_candidates_but_none_in_score_window():
    anchors, candidates = np.split(make_clustered_vectors(1_200), [200])
    order, tree = build_spanning_tree(anchors)
    anchors, num_scored = anchors[order], 0
    windows = [
        np.array([MiningConfig().window(int(anchor @ anchor))]) for anchor in anchors
    ]
    for i, (rows, scores) in enumerate(rescore(tree, anchors, windows, candidates)):
        exact_scores, ((min_score, max_score),) = candidates @ anchors[i], windows[i]
        assert (scores == exact_scores[rows]).all()
        assert set(
            np.flatnonzero((min_score <= exact_scores) & (exact_scores <= max_score))
        ) <= set(rows)
        num_scored += len(rows)
    assert num_scored < 0.4 * len(anchors) * len(candidates)


def test_spanning_tree_has_minimum_weight_and_few_pending_parents():
    points = np.random.default_rng(1).integers(-99, 99, (128, 3))
    order, tree = build_spanning_tree(points)
    assert (
        sorted(order) == list(range(128))
        and (tree.parents[1:] < np.arange(1, 128)).all()
    )
    distances = np.linalg.norm(points[:, None] - points, axis=2)
    components, mst_weight = np.arange(128), 0.0
    for a, b in zip(
        *np.unravel_index(np.argsort(distances, axis=None), distances.shape)
    ):
        if components[a] != components[b]:
            components[components == components[a]] = components[b]
            mst_weight += distances[a, b]
    assert tree.distances.sum() == pytest.approx(mst_weight)
    assert max(len({p for p in tree.parents[i:] if p < i}) for i in range(128)) <= 7


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (0, 1, [10, 0]),
        (1, 1, [10]),
        (2, 2, [9, 5, 5]),
        (3, 2, [3]),
        (4, 2, [2]),
        (5, 2, []),
    ]
    valid_rows += [(6, 1, [-4]), (7, 2, [-2]), (8, 1, [0, 1]), (10, 3, [1, 1])]
    invalid_rows = [(None, 1, [5]), (11, None, [5]), (12, 2, None), (13, 2, [5, None])]
    invalid_rows += [(20, 1, [2**62])]
    vectors_df = make_df(
        spark, VECTORS_SCHEMA, valid_rows * 2 + invalid_rows + [(3, 2, [1])]
    )
    name_collision_df = vectors_df.withColumns(
        dict.fromkeys(("anchor", "block", "rank", "row"), lit("x"))
    )
    triplets_df = mine_hard_negatives(name_collision_df, expr(ANCHOR_FILTER))
    assert_rows(
        triplets_df, [(0, 1, 1, 2, 100, 90), (0, 1, 2, 3, 100, 30), (0, 8, 1, 5, 0, 0)]
    )


def test_empty_input_returns_no_triplets(spark):
    assert_rows(run_mining(spark, []), [])


def test_quantize_floors_values_and_returns_null_for_non_finite_vectors(spark):
    embeddings = [[0.5, -0.001], [], None, [1.0, None], [float("nan")], [float("-inf")]]
    embeddings_df = make_df(
        spark, "n int, embedding array<float>", enumerate(embeddings)
    )
    assert_rows(
        embeddings_df.select("n", quantize("embedding")),
        enumerate([(128, -1), (), *[None] * 4]),
    )
