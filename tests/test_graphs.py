"""Tests for dictionary encoding, conformance checks, entity merging and pivoting of graphs."""

import pytest

from graphlift.operators import conformance, mapping, reasoning, summaries
from graphlift.queries.graphs import compact_graph
from graphlift.storage.outputs import get_current_run
from tests.support import assert_rows, make_df, collect_rows, triples

STRING = "xsd:string"


def axioms(spark, rows):
    return make_df(spark, "s string, p string, o string", rows)


def test_sample_terms_and_ids_map_one_to_one(spark, data_dir, duck):
    result = compact_graph(spark, data_dir).toArrow()
    expected = duck.sql(
        "SELECT DISTINCT graph_name, s, p, o, datatype, lang FROM graph_triples"
    )
    assert_rows(result.select(range(6)), expected.fetchall())
    term_id_pairs = set()
    for _, s, p, o, datatype, lang, *ids in collect_rows(result):
        term_id_pairs.update(
            zip([(s, None, None), (p, None, None), (o, datatype, lang)], ids)
        )
    terms, ids = map(set, zip(*term_id_pairs))
    assert len(terms) == len(ids - {None}) == len(term_id_pairs)


def test_conformance_accepts_any_declared_domain_or_range_without_inference(spark):
    ontology = [("A", "rdf:type", "owl:Class"), ("p", "rdf:type", "owl:ObjectProperty")]
    ontology += [
        ("p", "rdfs:domain", "A"),
        ("p", "rdfs:domain", "B"),
        ("p", "rdfs:range", "A"),
    ]
    rows = [("a", "rdf:type", "A"), ("b", "rdf:type", "A", STRING), ("a", "other", "a")]
    rows += [("a", "p", "a"), ("a", "p", "a", STRING), ("b", "p", "b"), ("b", "p", "b")]
    assert_rows(
        conformance.find_violations(
            triples(spark, rows), axioms(spark, ontology * 2)
        ).drop("lang"),
        [
            ("b", "rdf:type", "A", STRING, "undeclared_class"),
            ("a", "other", "a", None, "undeclared_property"),
            ("a", "p", "a", STRING, "range"),
            ("b", "p", "b", None, "domain"),
            ("b", "p", "b", None, "range"),
        ],
    )


def test_merges_same_as_entities_except_through_placeholders(spark):
    same_as_pairs = [("c", "b"), ("a", "b"), ("a", "unknown"), ("unknown", "d")]
    rows = [(s, "owl:sameAs", o) for s, o in same_as_pairs] + [
        ("d", "owl:sameAs", "a", STRING)
    ]
    graph_df = triples(
        spark, [*rows, ("b", "p", "c"), ("c", "p", "a"), ("d", "p", "c", STRING)]
    )
    canonical_df = reasoning.canonical_names(graph_df, ["unknown"])
    assert_rows(canonical_df, [("b", "a"), ("c", "a")])
    merged_df = reasoning.merge_entities(graph_df, canonical_df).drop("lang")
    assert_rows(merged_df, [("a", "p", "a", None, 2), ("d", "p", "c", STRING, 1)])


def test_class_pivot_counts_conflicts(spark):
    rows = [
        ("a", "rdf:type", "T"),
        ("bare", "rdf:type", "T"),
        ("other", "code", "1", STRING),
    ]
    rows += [
        ("a", "code", "2", STRING),
        ("a", "code", "10", STRING),
        ("a", "code", "0"),
    ]
    rows += [("a", "has", "z"), ("a", "has", "y"), ("a", "has", "z")]
    pivoted_df = summaries.pivot_class_to_rows(
        triples(spark, rows), "T", {"code": "code"}, {}, {"has": "has"}
    )
    assert_rows(pivoted_df, [("a", "10", ("y", "z"), 1), ("bare", None, (), 0)])
