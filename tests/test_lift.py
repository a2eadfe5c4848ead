"""Tests for lifting small relational databases to RDF and profiling their tables and keys."""

import hashlib
from dataclasses import replace

import pytest
from pyspark.sql.functions import col

from graphlift import Database, ForeignKey, Table
from graphlift.operators import profiling
from graphlift.operators.catalog import describe
from graphlift.operators.conformance import find_violations
from graphlift.operators.lift import get_all_links, lift_database, link_edges
from graphlift.operators.references import find_unresolved_references
from tests.examples import family_database, trade_database
from tests.support import assert_rows, make_df, collect_rows


def count_triples_by_kind(graph_df) -> tuple[int, int, int]:
    """Return the type, literal and edge triple counts, asserting there are no duplicates."""
    rows = collect_rows(graph_df)
    assert len(rows) == len(set(rows))
    type_count = sum(row[1] == "rdf:type" for row in rows)
    literal_count = sum(bool(row[3]) for row in rows)
    return type_count, literal_count, len(rows) - type_count - literal_count


def test_sparse_lift_drops_zero_values_and_zero_references(spark):
    assert count_triples_by_kind(
        lift_database(family_database(spark), sparse=True)
    ) == (7, 8, 1)


def test_composite_foreign_key_joins_on_all_columns(spark):
    edges_df = link_edges(get_all_links(trade_database(spark))[0]).filter(
        col("s").endswith("no=1")
    )
    predicate = "db:fk-product%24category%24id"
    target = "i:product/category=2;id=1"
    fk_columns = ("product_category", "product_id")
    assert_rows(edges_df, [("i:product_order/no=1", predicate, target, fk_columns)])


def test_identifiers_and_key_values_are_percent_encoded(spark):
    df = make_df(spark, "`a.b``;` string, iri string", [("x=1;/ é", "v")])
    graph_df = lift_database(Database("d", (Table("order line$", df, ("a.b`;",)),)))
    subject = "i:order%20line%24/a.b%60%3B=x%3D1%3B%2F%20%C3%A9"
    assert_rows(
        graph_df.select("s", "p", "o"),
        [
            (subject, "rdf:type", "db:order%20line%24"),
            (subject, "db:order%20line%24%24a.b%60%3B", "x=1;/ é"),
            (subject, "db:order%20line%24%24iri", "v"),
        ],
    )


def test_rows_without_primary_key_are_identified_by_row_hash(spark):
    serialized_keys = {
        (None, None): "",
        ("", None): "a=",
        (None, ""): "b=",
        ("x;b=y", None): "a=x%3Bb%3Dy",
        ("x", "y"): "a=x;b=y",
    }
    table = Table("t", make_df(spark, "a string, b string", [*serialized_keys] * 2))
    digests = [
        hashlib.sha256(key.encode()).hexdigest() for key in serialized_keys.values()
    ]
    assert_rows(
        table.entities.select("iri"), [(f"i:t/row-{digest}",) for digest in digests]
    )


def test_table_without_primary_key_supports_maps_and_signed_zeros(spark):
    df = make_df(
        spark, "m map<string, int>, x double", [({"k": 1}, 0.0), ({"k": 1}, -0.0)]
    )
    graph_df = lift_database(Database("d", (Table("t", df),)))
    assert_rows(graph_df.select("o"), [("db:t",), ('{"k":1}',), ("0.0",)])


def test_dangling_references_are_reported(spark):
    assert_rows(
        find_unresolved_references(family_database(spark)),
        [("child", "parent_id", "i:parent/id=99", 1)],
    )
    assert_rows(
        find_unresolved_references(Database("d", (family_database(spark)["parent"],))),
        [],
    )


def test_profiling_handles_empty_tables(spark):
    tables = (
        replace(table, rows=table.rows.limit(0)) for table in family_database(spark)
    )
    database = Database("empty", tuple(tables))
    assert_rows(
        profiling.missing_cells(database["parent"]), [("parent", "id", 0, 0, 0, 0)]
    )
    assert_rows(
        profiling.estimate_triple_counts(database),
        [("parent", 0, 0, 0), ("child", 0, 0, 0)],
    )
    assert_rows(profiling.discover_foreign_keys(database), [])


def test_foreign_key_discovery_tolerates_some_dangling_references(spark):
    keys = Table("key", make_df(spark, "id bigint", [(n,) for n in range(19)]), ("id",))
    users = Table(
        "user", make_df(spark, "near int, far int", [(n, n + 1) for n in range(20)] * 2)
    )
    words = Table("word", make_df(spark, "text string", [("1",)]), ("text",))
    result_df = profiling.discover_foreign_keys(Database("d", (keys, users, words)))
    assert_rows(result_df, [("user", "near", "key", 20, 19, 1.0)])


def test_keys_must_reference_existing_columns_and_tables(spark):
    df = make_df(spark, "id int")
    with pytest.raises(ValueError, match="no column"):
        Table("t", df, ("other",))
    with pytest.raises(ValueError, match="unknown"):
        Database("d", (Table("t", df, (), (ForeignKey(("id",), "gone", ("id",)),)),))
