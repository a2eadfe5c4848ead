"""Tests for minimal unique key discovery, checked against a brute-force search."""

import random
from itertools import combinations

import pytest

from graphlift import Table
from graphlift.cli import main
from graphlift.operators import unique_keys
from graphlift.operators.unique_keys import minimal_keys, with_proposed_key
from graphlift.queries.datasets import WAREHOUSE_KEYS
from graphlift.queries.lifting import discover_identity_keys
from graphlift.sources.tables import read_parquet
from tests.support import assert_rows, make_df, settings, staged_writes


def brute_force_unique_keys(columns, is_unique) -> list[tuple]:
    keys = []
    for size in range(1, len(columns) + 1):
        candidates = (
            cols
            for cols in combinations(columns, size)
            if not any({*k} <= {*cols} for k in keys)
        )
        keys += list(filter(is_unique, candidates))
    return keys


@pytest.mark.parametrize(
    ("sample_rows", "max_size"), [(0, None), (20, None), (1_000, 4)]
)
def test_minimal_keys_match_brute_force(spark, sample_rows, max_size):
    rng = random.Random(sample_rows)
    columns = "abcdefg"
    rows = {tuple(map(rng.randrange, (1, 2, 3, 9, 20, 40, 300))) for _ in range(150)}

    def is_unique(key):
        return len(
            {tuple(row[columns.index(name)] for name in key) for row in rows}
        ) == len(rows)

    table = Table(
        "t", make_df(spark, ", ".join(f"{name} int" for name in columns), [*rows] * 2)
    )
    expected = [
        key
        for key in brute_force_unique_keys(columns, is_unique)
        if len(key) <= (max_size or 7)
    ]
    assert len(expected) > 2
    assert [
        key.columns for key in minimal_keys(table, max_size, sample_rows)
    ] == expected


@pytest.mark.parametrize("sample_rows", [0, 9])
def test_value_equality_edge_cases(spark, sample_rows):
    schema = "`a.b` string, blank string, nan double, zero double, nil int, map map<int, int>"
    rows = [("é", None, float("nan"), 0.0, None, {1: 1, 2: 2})]
    rows += [("é", "", -float("nan"), -0.0, None, {2: 2, 1: 1})]
    keys = minimal_keys(
        Table("t", make_df(spark, schema, rows)), sample_rows=sample_rows
    )
    assert keys == [(("a.b",), False), (("blank",), True)]


def test_nearly_unique_candidate_is_refined_on_colliding_rows_only(spark):
    df = spark.range(50_000).selectExpr(
        "greatest(id, 1) AS a", "id % 2 AS b", "id % 3 AS c"
    )
    with staged_writes() as writes:
        keys = minimal_keys(Table("t", df), sample_rows=100)
    assert [key.columns for key in keys] == [("a", "b"), ("a", "c")]
    rows_read = [scan.rows for write in writes for scan in write.scans]
    # Three full scans: one to draw a larger sample, and two to validate the only candidate that passes it.
    assert rows_read.count(50_000) == 3 and rows_read[-1] == 2


@pytest.mark.parametrize("sample_rows", [0, 40])
def test_keys_match_brute_force_with_shared_shuffle(spark, monkeypatch, sample_rows):
    monkeypatch.setattr(unique_keys, "COPIED_ROWS", 100)
    rng, columns = random.Random(1), "abcd"
    values = ([None, "", "x"], [None, *range(20)], range(200), range(900))
    rows = {tuple(map(rng.choice, values)) for _ in range(150)}

    def is_unique(key):
        return len(
            {tuple(row[columns.index(name)] for name in key) for row in rows}
        ) == len(rows)

    table = Table("t", make_df(spark, "a string, b int, c int, d int", [*rows] * 2))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        keys = minimal_keys(table, sample_rows=sample_rows)
    assert [key.columns for key in keys] == brute_force_unique_keys(columns, is_unique)


def test_candidates_with_common_column_share_one_shuffle(spark, monkeypatch):
    monkeypatch.setattr(unique_keys, "COPIED_ROWS", 0)
    flag_exprs = [f"id % 2 + {i} AS flag{i}" for i in range(6)]
    table = Table("t", spark.range(4_000).selectExpr("id div 2 AS pair", *flag_exprs))
    # Disable AQE, which would replace the search plan with an empty relation when it returns no rows.
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, conf), staged_writes() as writes:
        keys = minimal_keys(table)
    assert [key.columns for key in keys] == [("pair", f"flag{i}") for i in range(6)]
    _, search_plan, fetch_plan = (write.plan for write in writes)
    assert (
        search_plan.count("REPARTITION_BY_NUM") == 1 and "Generate" not in search_plan
    )
    assert "hashpartitioning" not in fetch_plan


def test_single_row_table_has_one_key_per_column_and_empty_table_has_none(
    spark, tmp_path
):
    paths = [f"{tmp_path}/{row_count}" for row_count in range(2)]
    for row_count, path in enumerate(paths):
        make_df(spark, "a int, b int, c int", [(None, 1, 1)] * row_count).write.parquet(
            path
        )
    main(["discover-keys", f"{tmp_path}/out", *paths])
    expected = [(paths[1], (name,), name == "a", name == "b") for name in "abc"]
    assert_rows(read_parquet(spark, f"{tmp_path}/out"), expected)


def test_entity_iris_use_proposed_key(spark):
    table = Table("t", make_df(spark, "a int, b int", [(1, 7), (1, 7), (1, 8)]))
    assert_rows(
        with_proposed_key(table).entities.select("iri"), [("i:t/b=7",), ("i:t/b=8",)]
    )


def test_sample_table_keys_match_duckdb(spark, data_dir, duck):
    expected = []
    for name in WAREHOUSE_KEYS:

        def count_distinct(select_list):
            return duck.sql(
                f"SELECT count(*) FROM (SELECT DISTINCT {select_list} FROM {name})"
            ).fetchall()

        row_count, has_proposed_key = count_distinct("*"), False
        for key in brute_force_unique_keys(
            duck.table(name).columns,
            lambda cols: count_distinct(",".join(cols)) == row_count,
        ):
            null_predicate = " OR ".join(f"{column} IS NULL" for column in key)
            has_nulls = bool(
                duck.sql(f"FROM {name} WHERE {null_predicate} LIMIT 1").fetchall()
            )
            expected.append(
                (
                    name,
                    ",".join(key),
                    len(key),
                    has_nulls,
                    not (has_nulls or has_proposed_key),
                )
            )
            has_proposed_key |= not has_nulls
    assert "l_orderkey,l_linenumber" not in [row[1] for row in expected]
    assert_rows(discover_identity_keys(spark, data_dir), expected)
