"""Tests for model accuracy on held-out triples and for the absence of data leakage."""

from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from graphlift.learning import duplicates
from graphlift.learning.classes import cluster_entities, predict_classes
from graphlift.learning.duplicates import (
    find_duplicate_candidates,
    find_held_out_duplicates,
)
from graphlift.learning.features import FeatureEncoder
from graphlift.learning.link_prediction import predict_held_out_links
from graphlift.queries import learning
from tests.support import assert_rows, collect_rows, triples

STRING = "xsd:string"


def is_held_out(name: str) -> bool:
    return name.endswith(("0", "5"))


class DepotGraph:
    """In-memory copy of the sample instance graph in a data directory."""

    def __init__(self, data_dir: str):
        relation = duckdb.read_parquet(f"{data_dir}/graph_triples.parquet")
        self.rows = (
            relation.filter("graph_name = 'instance'")
            .select("s, p, o, datatype")
            .fetchall()
        )
        self.subjects = {s for s, *_ in self.rows}

    def targets(self, predicate: str) -> dict[str, set[str]]:
        targets_by_subject = defaultdict(set)
        for s, p, o, datatype in self.rows:
            if p == predicate and datatype is None:
                targets_by_subject[s].add(o)
        return targets_by_subject

    def classes(self) -> dict[str, str]:
        return {s: min(classes) for s, classes in self.targets("rdf:type").items()}


def test_class_prediction_meets_accuracy_threshold(spark, data_dir):
    depot = DepotGraph(data_dir)
    classes = depot.classes()
    result = collect_rows(learning.predict_entity_class(spark, data_dir))
    expected = [
        (s, classes.get(s))
        for s in depot.subjects
        if is_held_out(s) or s not in classes
    ]
    assert sorted(row[:2] for row in result) == sorted(expected)
    assert all(0 <= confidence <= 1 for *_, confidence in result)
    hits = [label == predicted for _, label, predicted, _ in result if label]
    assert sum(hits) >= 0.85 * len(hits)


def test_held_out_classes_do_not_leak_into_predictions(spark):
    def predict(held_out_class):
        rows = [(f"car{n}", "wheels", "4", STRING) for n in range(4)]
        rows += [(f"car{n}", "rdf:type", "Car") for n in range(1, 4)]
        rows += [(f"boat{n}", "rdf:type", "Boat") for n in range(1, 4)]
        graph_df = triples(spark, [*rows, ("car0", "rdf:type", held_out_class)])
        return collect_rows(
            predict_classes(graph_df, col("s") == "car0").drop("known_class")
        )

    baseline = predict("Car")
    assert baseline == predict("Boat")
    assert baseline[0][:2] == ("car0", "Car")


def test_class_prediction_with_no_labels_or_single_class(spark):
    untyped = [("a", "p", "b")]
    held_out = lit(False)
    assert_rows(
        predict_classes(triples(spark, untyped), held_out), [("a", None, None, None)]
    )
    single_class_df = triples(spark, [*untyped, ("c", "rdf:type", "C")])
    assert_rows(predict_classes(single_class_df, held_out), [("a", None, "C", 1.0)])


def test_clustering_meets_purity_threshold(spark, data_dir):
    depot = DepotGraph(data_dir)
    profiles = {s: set() for s in depot.subjects}
    for s, p, o, datatype in depot.rows:
        if p != "rdf:type":
            profiles[s].add(("out", p))
            if datatype is None and o in profiles:
                profiles[o].add(("in", p))
    result = collect_rows(learning.suggest_classes(spark, data_dir))
    assert sorted(row[:2] for row in result) == sorted(
        (s, len(p)) for s, p in profiles.items()
    )

    classes = depot.classes()
    class_counts = defaultdict(Counter)
    cluster_by_profile = {}
    for s, _, cluster in result:
        assert cluster_by_profile.setdefault(frozenset(profiles[s]), cluster) == cluster
        if s in classes:
            class_counts[cluster][classes[s]] += 1
    assert set(cluster_by_profile.values()) <= set(range(6))
    assert sum(max(counts.values()) for counts in class_counts.values()) >= 0.6 * len(
        classes
    )


def test_clustering_with_fewer_profiles_than_clusters(spark):
    assert_rows(cluster_entities(triples(spark), 6), [])
    types_only_df = triples(spark, [("a", "rdf:type", "A"), ("b", "rdf:type", "B")])
    assert_rows(cluster_entities(types_only_df, 6), [("a", 0, 0), ("b", 0, 0)])


def test_link_prediction_outperforms_popularity_baseline(spark, data_dir):
    sites = DepotGraph(data_dir).targets("dp:locatedAt")
    held_out = {s: targets for s, targets in sites.items() if is_held_out(s)}
    counts = Counter(site for s in sites.keys() - held_out.keys() for site in sites[s])
    most_common = set(sorted(counts, key=lambda site: (-counts[site], site))[:5])

    ranked = defaultdict(list)
    for s, *prediction in sorted(
        collect_rows(learning.predict_missing_links(spark, data_dir))
    ):
        ranked[s].append(prediction)
    assert ranked.keys() == held_out.keys()
    hits = 0
    for s, predictions in ranked.items():
        ranks, targets, scores = zip(*predictions)
        assert ranks == (1, 2, 3, 4, 5)
        assert len(set(targets) & counts.keys()) == 5
        assert list(scores) == sorted(scores, reverse=True)
        hits += not held_out[s].isdisjoint(targets)
    baseline = sum(not targets.isdisjoint(most_common) for targets in held_out.values())
    assert hits >= baseline + 0.1 * len(held_out)


@pytest.mark.parametrize("hidden_site", ["north", "secret"])
def test_link_prediction_uses_neighbours_and_ignores_held_out_target(
    spark, hidden_site
):
    rows = [
        ("a", "at", "north"),
        ("b", "at", "north"),
        ("c", "at", "south"),
        ("x", "knows", "c"),
    ]
    graph_df = triples(spark, [*rows, ("x", "at", hidden_site)])
    result_df = predict_held_out_links(graph_df, "at", col("s") == "x")
    assert_rows(result_df.drop("score"), [("x", 1, "south"), ("x", 2, "north")])


def test_link_prediction_returns_no_rows_without_candidates(spark):
    assert_rows(
        predict_held_out_links(triples(spark, [("x", "at", "y")]), "at", lit(True)), []
    )


def test_duplicate_matching_meets_recall_threshold(spark, data_dir):
    # Only the largest sample has enough held-out pairs to measure recall.
    largest_sample_dir = str(Path(data_dir).with_name("sf0.1"))
    depot = DepotGraph(largest_sample_dir)
    same_as_pairs = {
        (min(s, o), max(s, o))
        for s, targets in depot.targets("owl:sameAs").items()
        for o in targets & depot.subjects - {s}
    }
    held_out_pairs = {pair for pair in same_as_pairs if any(map(is_held_out, pair))}
    result = collect_rows(learning.match_duplicate_entities(spark, largest_sample_dir))
    predicted_pairs = {row[:2] for row in result}
    assert all(
        a < b and {a, b} <= depot.subjects and 0 <= score <= 1 for a, b, score in result
    )
    assert len(result) == len(predicted_pairs) <= len(depot.subjects) / 4
    assert predicted_pairs & same_as_pairs <= held_out_pairs
    assert len(predicted_pairs & held_out_pairs) >= 0.6 * len(held_out_pairs)


def test_frequent_value_does_not_cause_pair_explosion(spark):
    rows = [(f"e{n}", "colour", "red", STRING) for n in range(300)]
    for n, name in enumerate(["Alder Freight", "Birch Haulage", "Cedar Cargo"]):
        rows += [
            (f"a{n}", "name", name, STRING),
            (f"b{n}", "name", f"{name.upper()}.", STRING),
        ]
        rows.append((f"b{n}", "owl:sameAs", f"a{n}"))
    result_df = find_held_out_duplicates(
        triples(spark, rows), lambda name: name == "a0"
    )
    assert_rows(result_df.drop("score"), [("a0", "b0")])


def test_duplicate_matching_returns_no_rows_without_training_pairs(spark):
    graph_df = triples(spark, [(f"e{n}", "name", "same", STRING) for n in range(8)])
    assert_rows(find_duplicate_candidates(graph_df), [])


def test_pairs_sharing_selective_value_are_scored_on_all_values(spark):
    rows = [
        (f"twin{n}", "name", text, STRING)
        for n in range(12)
        for text in (f"A{n}", "Elm Line")
    ]
    rows += [(f"e{n}", "colour", "red", STRING) for n in range(300)]
    for n, name in enumerate(["Alder Freight", "Birch Haulage", "Cedar Cargo"]):
        rows += [(f"{side}{n}", "name", name, STRING) for side in "ab"]
        rows.append((f"b{n}", "owl:sameAs", f"a{n}"))
    expected = combinations(sorted(f"twin{n}" for n in range(12)), 2)
    assert_rows(find_duplicate_candidates(triples(spark, rows)).drop("score"), expected)


def make_similar_name_triples(count: int) -> list[tuple]:
    """Build synthetic companies with names differing by suffix, plus exact-match sameAs pairs."""
    rows = [(f"e{n:03}", "name", f"Elm Line {n:03}", STRING) for n in range(count)]
    for n, name in enumerate(["Alder Freight", "Birch Haulage", "Cedar Cargo"]):
        rows += [(f"{side}{n}", "name", name, STRING) for side in "ab"]
        rows.append((f"b{n}", "owl:sameAs", f"a{n}"))
    return rows


def test_finds_duplicate_pair_among_similar_names(spark):
    rows = make_similar_name_triples(98) + [
        (s, "name", "Elm Line", STRING) for s in ("x", "y")
    ]
    assert_rows(
        find_duplicate_candidates(triples(spark, rows)).drop("score"), [("x", "y")]
    )


def test_finds_all_duplicate_pairs_regardless_of_slice_size(spark):
    duplicate_ids = [f"x{n:02}" for n in range(40)]
    rows = make_similar_name_triples(60) + [
        (s, "name", "Elm Line", STRING) for s in duplicate_ids
    ]
    rows += [(s, f"own{n}", "v", STRING) for n, s in enumerate(duplicate_ids[:30])]
    graph_df = triples(spark, rows)
    baseline = collect_rows(find_duplicate_candidates(graph_df, max_share=10))
    assert sorted(row[:2] for row in baseline) == list(combinations(duplicate_ids, 2))
    assert_rows(
        find_duplicate_candidates(graph_df, max_share=10, slice_kinds=4), baseline
    )


def test_large_block_replication_is_bounded_and_preserves_all_pairs(spark, monkeypatch):
    duplicate_ids = [f"x{n:02}" for n in range(30)]
    slice_counts = []
    original_compare = duplicates._compared
    rows = make_similar_name_triples(0) + [
        (s, "name", "Elm Line", STRING) for s in duplicate_ids
    ]
    rows += [(s, f"own{s}", "v", STRING) for s in duplicate_ids]

    def compare_spy(df):
        slice_counts.append(df.agg(F.max("slices")).first()[0])
        return original_compare(df)

    monkeypatch.setattr(duplicates, "_compared", compare_spy)
    result_df = find_duplicate_candidates(
        triples(spark, rows), max_share=20, slice_kinds=1
    )
    assert_rows(result_df.drop("score"), combinations(duplicate_ids, 2))
    assert 1 < max(slice_counts) <= 8


def test_feature_encoder_keeps_rare_features(spark):
    df = spark.range(3).selectExpr(
        "transform(sequence(1, 90000), n -> id || ' ' || n) AS traits"
    )
    assert FeatureEncoder(df).encode(df).select("features").first()[0].size == 270_001
    hashed = (
        FeatureEncoder(df, dimensions=1_000).encode(df).select("features").first()[0]
    )
    assert hashed.size == hashed.numNonzeros() == 1_000
