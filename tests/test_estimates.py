"""Tests that approximate aggregates match exact results within their error bounds."""

import math
from itertools import combinations

import pytest
from pyspark.sql.functions import col, create_map, explode, lit, when

from graphlift.operators import sketches
from graphlift.queries import estimates
from tests.support import assert_rows, collect_rows, triples


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def test_sample_predicate_cardinalities(spark, data_dir, duck):
    exact = duck.sql("""
        SELECT graph_name, p, count(*), count(DISTINCT s), count(DISTINCT [o, datatype, lang])
        FROM graph_triples GROUP BY ALL ORDER BY ALL
    """).fetchall()
    actual = sorted(
        collect_rows(estimates.approx_predicate_cardinalities(spark, data_dir))
    )
    assert actual == [
        (*row[:3], approx_count(row[3]), approx_count(row[4])) for row in exact
    ]


def test_cardinality_distinguishes_objects_by_datatype_and_language(spark):
    rows = [
        ("", "p", "", None, None),
        ("", "p", "", "x", None),
        ("", "p", "", None, "x"),
    ] * 2
    quads_df = triples(spark, rows).withColumn("graph_name", lit("g"))
    assert_rows(sketches.predicate_cardinalities(quads_df), [("g", "p", 6, 1, 3)])


def test_sample_literal_lengths(spark, data_dir, duck):
    exact = duck.sql("""
        SELECT graph_name, p, list(o) FROM graph_triples WHERE datatype IS NOT NULL
        GROUP BY ALL ORDER BY graph_name, p
    """).fetchall()
    actual = sorted(collect_rows(estimates.approx_literal_lengths(spark, data_dir)))
    for row, (*key, literals) in zip(actual, exact, strict=True):
        lengths = sorted(len(literal.encode()) for literal in literals)
        n = len(literals)
        assert row[:4] == (*key, n, lengths[-1])
        assert row[4] <= row[5] <= row[6]
        for estimate, quantile in zip(row[4:], (0.5, 0.9, 0.99)):
            min_rank = max(math.ceil((quantile - 0.005) * n - 1), 1)
            assert (
                estimate
                in lengths[min_rank - 1 : math.floor((quantile + 0.005) * n + 1)]
            )


def test_sample_hot_terms(spark, data_dir, duck):
    exact = duck.sql("""
        SELECT name, value, count(*) AS n FROM (UNPIVOT quad_log ON sub, obj)
        GROUP BY name, value QUALIFY n * 1000 >= sum(n) OVER (PARTITION BY name)
    """).fetchall()
    assert_rows(estimates.approx_hot_terms(spark, data_dir), exact)


def test_finds_heavy_hitter_at_threshold_among_rare_terms(spark):
    row_id = col("id")
    term = when(row_id < 100, -1).when(row_id < 199, -2).when(row_id < 100_000, row_id)
    log_df = spark.range(0, 300_000, numPartitions=7).select(term.alias("obj"))
    assert_rows(sketches.find_heavy_hitters(log_df, ["obj"]), [("obj", -1, 100)])


def assert_overlaps(result_df, subjects: dict[int, set]) -> None:
    expected = []
    for a, b in combinations(sorted(subjects), 2):
        union_size = len(subjects[a] | subjects[b])
        jaccard = pytest.approx(len(subjects[a] & subjects[b]) / union_size, abs=0.05)
        expected.append((a, b, jaccard, approx_count(union_size)))
    assert sorted(collect_rows(result_df)) == expected


def test_sample_graph_overlap(spark, data_dir, duck):
    exact = duck.sql(
        "SELECT graph_id, list(sub) FROM quad_log WHERE added GROUP BY 1"
    ).fetchall()
    subjects = {graph_id: set(ids) for graph_id, ids in exact}
    assert_overlaps(estimates.approx_graph_overlap(spark, data_dir), subjects)


def test_overlap_of_graphs_exceeding_sketch_size(spark):
    offsets = {1: 0, 2: 50_000, 3: 900_000}
    size = 200_000
    graphs = explode(create_map(*(lit(x) for pair in offsets.items() for x in pair)))
    log_df = spark.range(size).select("id", graphs.alias("graph_id", "start"))
    log_df = log_df.withColumns({"sub": col("id") + col("start"), "added": lit(True)})
    subjects = {
        graph_id: set(range(start, start + size)) for graph_id, start in offsets.items()
    }
    assert_overlaps(sketches.estimate_graph_overlap(log_df), subjects)
