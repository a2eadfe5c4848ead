"""Test parsing, repairing and merging RDF files. The malformed lines are synthetic test data."""

import re
from collections import Counter
from datetime import datetime

import pytest
from graphlift.queries import rdf_files as queries
from graphlift.sources.pieces import read_lines
from graphlift.storage.outputs import get_current_run
from tests import sequential_rdf as plain
from tests.support import assert_rows, collect_rows

STRING = "xsd:string"
INSTANCE, DATASET = "http://example.org/instance#", "http://example.org/dataset#"


TURTLE_FILES = {
    "redeclared.ttl": [
        "x:early a x:b .",
        "@prefix x: <one#> .",
        "@prefix : <default#> .",
        "x:s x:p :o ,",
        '\t\t"a ; b"^^x:t ,',
        "",
        "@prefix x: <two#> .",
        "\t\tx:o ;",
        '\ta "1"^^xsd:integer ;',
        '\tx:q "\\n"@en ,',
        "\t\t<x:kept> .",
        ":s x:p x:a:b .",
        "@prefix unused: <u> .",
    ],
    "own-prefixes.ttl": ["@prefix x: <three#> .", "x:s x:p :o ."],
    "orphan.ttl": ["", "\tx:p x:o ;", "x:s x:p x:o ."],
    "cut.ttl": [
        "x:s x:p x:o ;",
        '\tx:p "cut',
        "\tx:p x:o .",
        "x:s  x:p x:o .",
        "x:s x:p a .",
    ],
    "no-triples.ttl": ["@prefix x: <one#> ."],
}


def load_valid_chunks(duck) -> list[set[tuple]]:
    documents = map(
        plain.read_turtle,
        plain.load_sample_files(duck, r"instance-[0-9]+\.ttl").values(),
    )
    return [
        set(document.triples.values()) for document in documents if not document.bad
    ]


def with_absolute_iris(triple: tuple) -> tuple:
    def expand_iri(name):
        return name and re.sub("^dataset:", DATASET, re.sub("^_:", INSTANCE, name))

    s, p, o, datatype, lang = triple
    return (
        expand_iri(s),
        expand_iri(p),
        o if datatype else expand_iri(o),
        expand_iri(datatype),
        lang,
    )


def test_sample_ntriples_are_parsed(spark, data_dir, duck):
    expected = [
        (path, line_no, *triple)
        for path, lines in plain.load_sample_files(duck, r".*\.nt").items()
        for line_no, triple in plain.read_ntriples(lines).triples.items()
    ]
    assert_rows(queries.parse_ntriples(spark, data_dir), expected)


def test_sample_ntriples_are_repaired(spark, data_dir, duck):
    def strip_identifiers(line):
        return re.sub(r'("(?:[^"\\]|\\.)*"|\. #.*)|<[^>]*>|_:\w+', r"\1", line)

    files = plain.load_sample_files(duck, r".*\.nt")
    result = collect_rows(queries.repair_ntriples_namespaces(spark, data_dir))
    assert sorted(row[:2] for row in result) == sorted(
        (f, n) for f in files for n in files[f]
    )
    for path, line_no, line, status in result:
        original = files[path][line_no]
        before = plain.read_ntriples({1: original})
        after = plain.read_ntriples({1: line})
        repair_status = "repaired" if line != original else "unchanged"
        assert status == ("malformed" if before.bad else repair_status)
        if before.triples:
            assert after.triples[1] == with_absolute_iris(before.triples[1])
            assert strip_identifiers(line) == strip_identifiers(original)
        else:
            assert line == original


def test_sample_files_are_validated(spark, data_dir, duck):
    expected = []
    for path, lines in plain.load_sample_files(duck, r".*\.(nt|ttl)").items():
        document = (
            plain.read_ntriples(lines)
            if path.endswith(".nt")
            else plain.read_turtle(lines)
        )
        expected.append(
            (path, len(document.triples), len(document.other), tuple(document.bad))
        )
    assert_rows(queries.validate_rdf_files(spark, data_dir), expected)


def test_sample_chunks_are_merged(spark, data_dir, duck):
    chunk_counts = Counter(
        triple for chunk in load_valid_chunks(duck) for triple in chunk
    )
    expected = [(*triple, count) for triple, count in chunk_counts.items()]
    assert_rows(queries.merge_graph_chunks(spark, data_dir), expected)


def test_sample_formats_are_merged(spark, data_dir, duck):
    ttl_graph = set().union(*load_valid_chunks(duck))
    nt_graph = {
        with_absolute_iris(triple)
        for lines in plain.load_sample_files(duck, r"instance-[0-9]+\.nt").values()
        for triple in plain.read_ntriples(lines).triples.values()
    }
    expected = [
        (*triple, triple in nt_graph, triple in ttl_graph)
        for triple in nt_graph | ttl_graph
    ]
    assert_rows(queries.merge_rdf_formats(spark, data_dir), expected)


def test_sample_chunks_are_converted_over_three_runs(spark, data_dir, duck):
    latest_arrivals = duck.sql(
        "SELECT file_path, max(landed_at) FROM rdf_lines GROUP BY 1"
    )
    arrival_times = dict(latest_arrivals.fetchall())
    expected = []
    for path, lines in plain.load_sample_files(
        duck, r"(instance|prov)-[0-9]+\.ttl"
    ).items():
        document = plain.read_turtle(lines)
        triple_count = len(set(document.triples.values()))
        outcome = ("failed", None) if document.bad else ("converted", triple_count)
        expected.append(
            (path, 1 if arrival_times[path] < datetime(2025, 1, 16) else 2, *outcome)
        )
    assert_rows(queries.resume_chunk_conversion(spark, data_dir), expected)
