"""Test helpers for building small DataFrames and comparing results."""

import inspect
import json
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from types import ModuleType
from typing import NamedTuple
from unittest.mock import patch

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from graphlift.operators.frames import create_local_df
from graphlift.operators.triples import TRIPLE_SCHEMA
from graphlift.storage import scratch


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple] = ()) -> DataFrame:
    """Create a DataFrame from the given rows, padding short rows with nulls."""
    return create_local_df(spark, rows, schema)


def triples(spark: SparkSession, rows: Iterable[tuple] = ()) -> DataFrame:
    """Create a DataFrame with the triple schema from the given rows."""
    return make_df(spark, TRIPLE_SCHEMA, rows)


def make_lines_df(spark: SparkSession, files: Mapping[str, list[str]]) -> DataFrame:
    """Create a DataFrame with one row per line of each file, numbered from 1."""
    rows = [
        (path, *line) for path, lines in files.items() for line in enumerate(lines, 1)
    ]
    return make_df(spark, "file_path string, line_no bigint, line_text string", rows)


def write_test_files(directory: Path, files: Mapping[str, bytes | str]) -> str:
    """Write the given files under a directory and return its path."""
    for name, content in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(directory)


def read_json_lines(directory: Path) -> list[dict]:
    """Read all records from the JSON Lines part files in a directory."""
    parts = (part.read_bytes() for part in directory.glob("*.json"))
    return [json.loads(line) for part in parts for line in part.splitlines()]


def _hashable(value):
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(_hashable, value)) if isinstance(value, list) else value


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows of a DataFrame or Arrow table as hashable tuples."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(map(_hashable, column.to_pylist()) for column in table.columns)))


def assert_rows(actual: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that a result has exactly the expected rows, including duplicates, in any order."""
    actual_counts = Counter(collect_rows(actual))
    expected_counts = Counter(expected)
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not (extra or missing), (
        f"{len(extra)} surplus, such as {extra[:3]!s:.900}\n"
        f"{len(missing)} missing, such as {missing[:3]!s:.900}"
    )


def assert_matches_sql(df: DataFrame, duck, sql: str) -> None:
    """Assert that columns, types and rows match a DuckDB query, with a tolerance for doubles."""
    actual = df.toArrow()
    expected = duck.sql(sql).to_arrow_table()
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    if pa.float64() not in actual.schema.types:
        assert_rows(actual, collect_rows(expected))
        return
    for actual_row, expected_row in zip(
        sorted(collect_rows(actual)), sorted(collect_rows(expected)), strict=True
    ):
        approx_row = [
            pytest.approx(x, rel=1e-9) if isinstance(x, float) else x
            for x in expected_row
        ]
        assert list(actual_row) == approx_row


def jobs_with_sql(jobs_module: ModuleType, sql_module: ModuleType) -> list:
    """Build pytest parameters pairing each job with the SQL constant named after it."""
    return [
        pytest.param(job, getattr(sql_module, name.upper()), id=name)
        for name, job in inspect.getmembers(jobs_module, inspect.isfunction)
        if job.__module__ == jobs_module.__name__ and hasattr(sql_module, name.upper())
    ]


@contextmanager
def stopping_before_commit(
    surfaces_as: type[Exception] = InterruptedError,
) -> Iterator[None]:
    """Simulate a job failure after all data is written but before the commit."""
    commit_failure = patch(
        "graphlift.storage.folders.create_text", side_effect=InterruptedError
    )
    with commit_failure, pytest.raises(surfaces_as):
        yield


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class Scan(NamedTuple):
    """File and row counts that Spark reports for a scan of ``path``."""

    path: str
    files: int
    rows: int


class Measured(NamedTuple):
    """Output row count, final physical plan and scan metrics of an executed DataFrame."""

    rows: int
    plan: str
    scans: list[Scan]


def profile_execution(df: DataFrame) -> Measured:
    """Execute a DataFrame and return its row count, final plan and scan metrics."""
    execution = df._jdf.queryExecution()
    row_count = execution.toRdd().count()
    scans = []
    nodes = [execution.executedPlan()]
    for node in nodes:
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            nodes.append(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            nodes.append(node.plan())
        elif node_type == "FileSourceScanExec":
            counts = (
                node.metrics().apply(name).value()
                for name in ("numFiles", "numOutputRows")
            )
            scans.append(
                Scan(node.relation().location().rootPaths().head().toString(), *counts)
            )
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return Measured(
        row_count, nodes[0].toString().partition("== Initial Plan ==")[0], scans
    )


@contextmanager
def staged_writes() -> Iterator[list[Measured]]:
    """Profile every intermediate DataFrame written to scratch storage within the context."""
    profiles = []
    original_write = scratch.write_observed

    def profile_and_write(df, *args, **metrics):
        profiles.append(profile_execution(df))
        return original_write(df, *args, **metrics)

    with patch.object(scratch, "write_observed", profile_and_write):
        yield profiles
