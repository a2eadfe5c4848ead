"""Tests for incremental export and indexing of a chunk archive, using synthetic chunks."""

from datetime import datetime
from pathlib import Path

import pytest
from graphlift.queries import rdf_files as queries
from graphlift.storage.outputs import get_current_run
from tests import sequential_rdf as plain
from tests.support import assert_rows


def make_chunk(*objects: str) -> str:
    return "".join(f"<x:a> <x:p> <x:{name}> .\n" for name in objects)


def read_exported_lines(spark, output_path: str) -> list[str]:
    parts = Path(get_current_run(spark, output_path)).glob("*.txt")
    return sorted(
        line for part in parts for line in part.read_text().splitlines(keepends=True)
    )


def first_run_by_triple(duck) -> dict[tuple, int]:
    """Map each triple in the valid instance chunks to the first run (1 or 2) that ingests it."""
    latest = duck.sql("SELECT file_path, max(landed_at) FROM rdf_lines GROUP BY 1")
    landed_at = dict(latest.fetchall())
    first_runs = {}
    for path, lines in plain.load_sample_files(duck, r"instance-[0-9]+\.ttl").items():
        document = plain.read_turtle(lines)
        run = 1 + (landed_at[path] >= datetime(2025, 1, 16))
        for triple in () if document.bad else document.triples.values():
            first_runs[triple] = min(run, first_runs.get(triple, run))
    return first_runs


def test_incremental_export_emits_each_triple_when_first_seen(spark, data_dir, duck):
    expected = [(*triple, run) for triple, run in first_run_by_triple(duck).items()]
    assert_rows(queries.export_chunk_additions(spark, data_dir), expected)


def test_incremental_indexing_produces_full_graph(spark, data_dir, duck):
    assert_rows(
        queries.index_chunks_incrementally(spark, data_dir),
        list(first_run_by_triple(duck)),
    )
