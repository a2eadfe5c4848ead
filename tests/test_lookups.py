"""Tests for lookups and data skipping in compact graphs and the quad store."""

import random
from dataclasses import replace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from graphlift.operators import history
from graphlift.plans import store as jobs
from graphlift.sources import quad_store
from graphlift.sources.quad_store import QuadStore
from graphlift.storage.parquet_indexes import bloom_filter_options, read_column_max
from tests.support import assert_rows, make_df, collect_rows, staged_writes, triples

CYCLE_TRIPLES = [
    (f"n{n}", "next", f"n{(n + 1) % 3_000}", None, None) for n in range(3_000)
]
CYCLE_TRIPLES += [
    ("n5", "rdf:type", "A", None, None),
    ("n6", "name", "n5", "xsd:string", "en"),
]


def neighbours(entities):
    outgoing = [(row[0], "outgoing", *row) for row in CYCLE_TRIPLES]
    incoming = [(row[2], "incoming", *row) for row in CYCLE_TRIPLES if row[3] is None]
    return [row for row in outgoing + incoming if row[0] in entities]


def corrupt_data_pages(directory) -> None:
    """Corrupt the test's Parquet files so that reading rows fails but footers remain readable."""
    for path in directory.rglob("*.parquet"):
        content = path.read_bytes()
        footer_size = int.from_bytes(content[-8:-4], "little") + 8
        path.write_bytes(
            content[:4]
            + b"\xff" * (len(content) - footer_size - 4)
            + content[-footer_size:]
        )


def make_store(spark, directory, uris, graph_versions) -> QuadStore:
    log_rows = [
        (1, 1, "uri", 1, None, None, None, None, *pair, True) for pair in graph_versions
    ]
    (directory / "given").mkdir()
    paths = [f"{directory}/given/{name}.parquet" for name in ("uris", "log")]
    pq.write_table(make_df(spark, "id bigint, uri string", uris).toArrow(), paths[0])
    pq.write_table(make_df(spark, history.LOG_SCHEMA, log_rows).toArrow(), paths[1])
    return QuadStore.copy_of(spark, *paths, f"{directory}/store")


def test_registering_small_iri_batch_skips_most_row_groups(
    spark, tmp_path, monkeypatch
):
    table_spec = replace(
        quad_store._TABLES["uris"], write_options=bloom_filter_options("uri", 1_000)
    )
    monkeypatch.setitem(quad_store._TABLES, "uris", table_spec)
    store = QuadStore(spark, str(tmp_path))
    with store.transaction():
        store.register(
            spark.range(60_000).selectExpr("'i:' || id AS uri", "true AS added")
        )
    before = set(collect_rows(store.uris))

    existing = ["i:1", "i:31000", "i:59999"]
    new = [f"i:{n}x" for n in range(99)] + ["", "it's ${é}"]
    batch_df = make_df(spark, "uri string", zip(existing + new)).withColumn(
        "added", lit(True)
    )
    with store.transaction(), staged_writes() as writes:
        entries_df = store.register(batch_df)
    (scan,) = (
        scan for write in writes for scan in write.scans if "/uris/" in scan.path
    )
    # The dictionary is unsorted, so any row group pruning must come from the Bloom filters.
    assert 0 < scan.rows <= 6_000
    assert_rows(
        entries_df.select("uri", "is_new"),
        [(uri, uri in new) for uri in existing + new],
    )
    after = set(collect_rows(store.uris))
    assert before < after and len(dict(after)) == len(before) + len(new)


def test_indexing_imported_dictionary_preserves_ids(spark, tmp_path):
    uris = [(70, "a"), (3, "c"), (-9, "b")]
    store = make_store(spark, tmp_path, uris, [])
    jobs.index_dictionary(store)
    assert_rows(store.uris, uris)
    assert all("/store/" in path for path in store.uris.inputFiles())
    assert (store.highest_id(), store.next_version()) == (70, 1)


def test_highest_id_and_next_version_read_only_metadata(spark, tmp_path):
    store = make_store(
        spark, tmp_path, [(1, "g"), (2**40, "h")], [(1, 3), (1, 8), (2**40, 5)]
    )
    jobs.roll_back(store, "h", 5)
    corrupt_data_pages(tmp_path / "given")
    assert (store.highest_id(), store.next_version()) == (2**40, 9)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        store.log.collect()


def test_next_version_is_correct_after_each_rollback(spark, tmp_path):
    store = make_store(
        spark, tmp_path, [(1, "g"), (2, "h")], [(1, 2), (1, 7), (1, 8), (2, 8)]
    )
    jobs.commit_graphs(
        store, triples(spark, CYCLE_TRIPLES[:1]).withColumn("graph_name", lit("g")), "b"
    )
    assert store.next_version() == 10 and store.highest_id() == max(
        dict(collect_rows(store.uris))
    )
    for graph_name, version, expected_next in zip(
        "gghgg", (9, 8, 8, 7, 2), (9, 9, 8, 3, 1)
    ):
        jobs.roll_back(store, graph_name, version)
        assert store.next_version() == expected_next


def test_appended_rows_are_read_back_from_stored_log(spark, tmp_path):
    store = make_store(spark, tmp_path, [(1, "g")], [(1, 2)])
    graph_versions = [(1, 2), (1, 3), (2, 3)]
    rows = [
        (1, 1, "uri", 1, None, None, None, None, *pair, True) for pair in graph_versions
    ]
    with store.transaction():
        appended_df = store.append_unlogged(make_df(spark, history.LOG_SCHEMA, rows))
    assert_rows(appended_df, rows[1:])
    assert {path.partition("/store/")[2][:4] for path in appended_df.inputFiles()} == {
        "log/"
    }


def test_read_column_max_falls_back_to_scan_without_statistics(spark, tmp_path):
    pq.write_table(
        pa.table({"id": [4, 9, 2]}), tmp_path / "f.parquet", write_statistics=False
    )
    assert read_column_max(spark, [str(tmp_path)], "id bigint") == 9
