"""Tests for reading tables and keys from a catalog with duplicate and incomplete metadata."""

import pytest

from graphlift import ForeignKey
from graphlift.operators import catalog
from tests.support import assert_rows, make_df

PRIMARY_KEY_USAGE = ("pk", "PRIMARY KEY", 1, None, None)


def to(table, column, position=1, name="fk"):
    return name, "FOREIGN KEY", position, table, column


def make_catalog_row(
    table,
    name,
    position,
    key_usages,
    schema="public",
    kind="BASE TABLE",
    db=("d", "postgres"),
):
    return *db, "host", schema, table, kind, name, position, "int", "YES", key_usages


@pytest.fixture(scope="module")
def columns(spark):
    rows = [
        make_catalog_row(
            "pair", "y", 2, [PRIMARY_KEY_USAGE, ("u", "UNIQUE", 1, None, None)]
        ),
        make_catalog_row("pair", "x", 1, [PRIMARY_KEY_USAGE, PRIMARY_KEY_USAGE]),
        make_catalog_row("pair", "note", 3, [None, (None, None, None, None, None)]),
        make_catalog_row("use", "b", 1, [to("pair", "y", 2), to("pair", "y", 2)]),
        make_catalog_row(
            "use", "a", 1, [to("pair", "x"), to("gone", "id", name="other")]
        ),
        make_catalog_row(
            "use", "c", 3, [to("pair", None), to("pair", "x", name="half")]
        ),
        make_catalog_row("use", "d", 4, None),
        make_catalog_row("use", "elsewhere", 1, [PRIMARY_KEY_USAGE], schema="audit"),
        make_catalog_row("report", "x", 1, [], kind="VIEW"),
        make_catalog_row(
            "own", "id", 1, [to("own", "id")], schema="m", db=("m", "mysql")
        ),
        make_catalog_row("other", "id", 1, [], db=("m", "mysql")),
    ]
    return make_df(spark, catalog.CATALOG_SCHEMA, rows)


def test_base_tables_excludes_views_and_other_schemas(columns):
    assert_rows(
        catalog.base_tables(columns),
        [
            ("d", "pair", 3, True, ("x", "y"), ("note",)),
            ("d", "use", 4, False, ("a", "b", "c", "d"), ()),
            ("m", "own", 1, False, ("id",), ()),
        ],
    )


def test_foreign_keys_pair_source_and_referenced_columns(columns):
    assert_rows(
        catalog.foreign_keys(columns),
        [
            ("d", "use", "fk", "pair", ("a", "b"), ("x", "y"), True),
            ("d", "use", "half", "pair", ("c",), ("x",), False),
            ("d", "use", "other", "gone", ("a",), ("id",), False),
            ("m", "own", "fk", "own", ("id",), ("id",), False),
        ],
    )


def test_load_order_ignores_unknown_tables_and_self_references(columns):
    expected = [
        ("d", "pair", 0, False, 0),
        ("d", "use", 1, False, 1),
        ("m", "own", 0, False, 0),
    ]
    assert_rows(catalog.load_order(columns), expected)


def test_open_database_keeps_only_resolvable_keys(spark, columns):
    df = make_df(spark, "d int, c int, b int, a int, note int, y int, x int")
    database = catalog.open_database(columns, "d", lambda name: df)
    assert database["pair"].primary_key == ("x", "y")
    assert database["use"].rows.columns == ["a", "b", "c", "d"]
    assert database["use"].foreign_keys == (
        ForeignKey(("a", "b"), "pair", ("x", "y")),
        ForeignKey(("c",), "pair", ("x",)),
    )
    with pytest.raises(ValueError, match="no tables"):
        catalog.open_database(columns, "unknown", lambda name: df)
