"""Test streaming queries across restarts, including micro-batch replay."""

import os
import queue
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from graphlift import Database
from graphlift.operators.calls import CALL_SCHEMA
from graphlift.operators.lift import lift_table
from graphlift.sources.pieces import PIECE_BYTES
from graphlift.sources.quad_store import QuadStore
from graphlift.storage.table_set import TableSet
from graphlift.streaming import changes, files, rows
from graphlift.streaming.runner import (
    PROCESSED_FILES_SPECS,
    start_folder_stream,
    read_parquet_stream,
)
from tests.examples import trade_database
from tests.support import (
    assert_rows,
    make_df,
    write_test_files,
    collect_rows,
    settings,
    staged_writes,
    stopping_before_commit,
)


class ParquetStreamSource:
    """A streaming source backed by a directory of Parquet files."""

    def __init__(self, spark, folder: Path, schema: str):
        folder.mkdir()
        self._spark = spark
        self._folder = str(folder)
        self._schema = schema
        self.stream = read_parquet_stream(spark, self._folder, schema)

    def land(self, *records: tuple) -> None:
        make_df(self._spark, self._schema, records).write.mode("append").parquet(
            self._folder
        )


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def calls(spark, tmp_path):
    return ParquetStreamSource(spark, tmp_path / "inbox", CALL_SCHEMA)


def make_change(change_id, op, target, version, sent_at=None):
    return change_id, op, "uri", "s", "p", target, None, "g", version, sent_at


def uncommit_last_batch(folder: Path) -> None:
    """Delete the last checkpoint commit to simulate a crash right after the batch was written."""
    commits_dir = next(folder.glob("_checkpoint*/**/commits"))
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def test_delete_stays_pending_across_restarts_until_iris_exist(spark, tmp_path, calls):
    def run_stream():
        store = QuadStore(spark, str(tmp_path / "store"))
        changes.apply_change_stream(calls.stream, store).awaitTermination()
        return store

    initial_changes = [
        make_change(1, "delete", "late", 2),
        make_change(2, "delete", "never", 2),
        make_change(3, "bad", "x", 1),
    ]
    calls.land(*initial_changes, make_change(4, "insert", "o", 1))
    initial_ids = set(collect_rows(run_stream().uris))
    calls.land(
        *initial_changes,
        make_change(5, "insert", "late", 1),
        make_change(6, "insert", "o", 1),
    )
    with stopping_before_commit(StreamingQueryException):
        run_stream()
    run_stream()
    uncommit_last_batch(tmp_path / "store")
    store = run_stream()

    outcomes = ["retracted", "pending", "rejected", "asserted", "asserted", "asserted"]
    assert_rows(
        changes.get_change_outcomes(store).drop("version_no"), enumerate(outcomes, 1)
    )
    log_df = store.readable(store.log).select("obj", "added")
    assert_rows(log_df, [("o", True), ("late", True), ("late", False)])
    assert initial_ids < set(collect_rows(store.uris))


def test_changes_are_resolved_by_version_not_arrival_order(spark, tmp_path, calls):
    batches = [
        [
            make_change(1, "delete", "hidden", 5),
            make_change(2, "delete", "back", 5),
            make_change(3, "insert", "a", 9),
        ],
        [
            make_change(4, "insert", "hidden", 5),
            make_change(5, "insert", "back", 6),
            make_change(6, "insert", "a", 2),
        ],
    ]
    for batch in batches:
        calls.land(*batch)
        links = changes.CurrentLinks(spark, str(tmp_path / "links"))
        links.follow(calls.stream).awaitTermination()
    assert_rows(links.visible().select("obj", "lastver"), [("back", 6), ("a", 9)])


def test_stream_with_trigger_interval_keeps_running(spark, tmp_path, calls):
    folder = str(tmp_path / "links")
    query = changes.CurrentLinks(spark, folder).follow(
        calls.stream, interval="100 milliseconds"
    )
    try:
        for version, op, expected in [(1, "insert", [("o",)]), (2, "delete", [])]:
            calls.land(make_change(version, op, "o", version))
            # Wait twice: the first call may return based on a listing that predates the new file.
            query.processAllAvailable()
            query.processAllAvailable()
            assert_rows(
                changes.CurrentLinks(spark, folder).visible().select("obj"), expected
            )
    finally:
        query.stop()


def test_change_rates_deduplicate_and_aggregate_by_event_hour(spark, tmp_path, calls):
    def run_stream():
        rates = changes.ChangeRates(spark, str(tmp_path / "rates"))
        rates.follow(calls.stream).awaitTermination()
        return rates.read("hourly")

    # The earlier timestamp falls in a daylight saving time gap in the session time zone.
    early = datetime(2024, 3, 10, 2)
    recent = datetime(2025, 1, 1, 0)
    calls.land(
        make_change(1, "insert", "o", 7, recent), make_change(2, "insert", "o", 1)
    )
    run_stream()
    late_change = make_change(3, "delete", "o", None, early.replace(minute=59))
    calls.land(
        make_change(1, "insert", "o", 7, recent),
        make_change(4, "delete", None, 8, recent),
        late_change,
        late_change,
    )
    run_stream()
    uncommit_last_batch(tmp_path / "rates")
    assert_rows(run_stream(), [("g", recent, 1, 1, 8), ("g", early, 0, 1, None)])


@pytest.mark.parametrize("piece_bytes", [4, PIECE_BYTES])
def test_chunks_are_merged_incrementally(spark, tmp_path, piece_bytes):
    input_dir = tmp_path / "inbox"
    (input_dir / "run 1").mkdir(parents=True)
    batches = {
        2_000_000_000: {
            "run 1/instance-3.ttl": "x:a a x:b .\n",
            "prov-0.ttl": "x:a a x:b .\ncut",
        },
        1_000_000_000: {
            "instance-0.ttl": "x:a a x:b ,\r\n\t\tx:c .",
            "notes.ttl": "x:n a x:n .",
        },
    }
    for landed_at, batch in batches.items():
        for name, text in batch.items():
            (input_dir / name).write_bytes(text.encode())
            os.utime(input_dir / name, (landed_at, landed_at))
        merged = files.MergedChunks(spark, str(tmp_path / "merged"))
        merged.follow(str(input_dir), piece_bytes=piece_bytes).awaitTermination()
    graph_df = merged.graph.read().selectExpr("graph_name", "o", "year(first_landed)")
    assert_rows(graph_df, [("instance", "x:b", 2001), ("instance", "x:c", 2001)])
    assert_rows(
        merged.read("failed").drop("line_text"), [("prov-0.ttl", n, 2) for n in (1, 2)]
    )


@pytest.mark.parametrize("piece_bytes", [4, PIECE_BYTES])
def test_each_dump_is_converted_exactly_once(spark, tmp_path, piece_bytes):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "converted"
    input_dir.mkdir()
    # The corrupt bytes are synthetic test data.
    script = "GO\r\nINSERT [dbo].[t] VALUES (N'é')\r\nit's\r\n".encode("utf-16le")
    for batch in (
        {"a.sql": script, "bad.sql": b"\0"},
        {"_copy.sql": script, "e": b""},
        {},
    ):
        for name, content in batch.items():
            (input_dir / name).write_bytes(content)
        converted = files.ConvertedDumps(spark, str(output_dir))
        if "e" in batch:
            with stopping_before_commit(StreamingQueryException):
                converted.follow(str(input_dir), "shop").awaitTermination()
        converted.follow(
            str(input_dir), "shop", piece_bytes=piece_bytes
        ).awaitTermination()
    valid_files = ["a.sql", "_copy.sql"]
    expected = [(name, "utf-16le", False, 1, 1, 1) for name in valid_files]
    expected.append(("e", "us-ascii", False, 0, 0, 0))
    assert_rows(
        converted.read("record"),
        [*expected, ("bad.sql", "utf-16be", True, *[None] * 3)],
    )
    statement = """INSERT INTO "shop"."t" VALUES ('é');"""
    assert_rows(
        converted.read("good_lines"), [(name, 2, statement) for name in valid_files]
    )
    assert_rows(
        converted.read("error_lines"), [(name, 3, "it's") for name in valid_files]
    )
    assert_rows(converted.read("damaged"), [("bad.sql", "utf-16be", None, b"\0")])


def test_folder_stream_commits_backlog_in_batches_and_picks_up_new_files(
    spark, tmp_path
):
    def process_batch(listing_df):
        for row in listing_df.collect():
            seen.put(row.file_path)

    names = [f"d/{n:02}" for n in range(60)]
    seen = queue.Queue()
    input_dir = write_test_files(tmp_path / "inbox", dict.fromkeys(names, ""))
    tables = TableSet(spark, f"{tmp_path}/tables", PROCESSED_FILES_SPECS)
    for _ in range(2):
        start_folder_stream(
            input_dir, tables, process_batch, files_per_commit=20
        ).awaitTermination()
    assert (
        tables.commit_no == 3
        and sorted(seen.get() for _ in range(seen.qsize())) == names
    )

    query = start_folder_stream(
        input_dir, tables, process_batch, interval="100 milliseconds"
    )
    try:
        for name in ("late", "later"):
            write_test_files(tmp_path / "inbox", {name: ""})
            assert seen.get(timeout=120) == name
    finally:
        query.stop()


def make_streaming_table(spark, folder: Path, table):
    source = ParquetStreamSource(spark, folder / table.name, table.rows.schema.toDDL())
    return source, replace(table, rows=source.stream)


def test_streaming_lift_matches_batch_lift(spark, tmp_path):
    static_db = trade_database(spark)
    output_dir = tmp_path / "triples"
    source, orders = make_streaming_table(spark, tmp_path, static_db["product_order"])
    database = Database("trade", (static_db["product"], static_db["customer"], orders))
    for order in collect_rows(static_db["product_order"].rows):
        source.land(order)
        rows.lift_rows(database, orders.name, str(output_dir)).awaitTermination()
        uncommit_last_batch(output_dir)
    expected = collect_rows(lift_table(static_db, static_db["product_order"]))
    assert_rows(spark.read.parquet(str(output_dir)), expected)


def test_references_are_resolved_regardless_of_arrival_order(spark, tmp_path):
    order_source, orders = make_streaming_table(
        spark, tmp_path, trade_database(spark)["product_order"]
    )
    customer_source, customers = make_streaming_table(
        spark, tmp_path, trade_database(spark)["customer"]
    )
    for source, records in [
        (order_source, [(1, 1, 1, 0), (2, 1, 1, 9), (3, 1, 1, None)]),
        (customer_source, [(0,)]),
        (order_source, [(4, 1, 1, 0)]),
    ]:
        source.land(*records)
        links = rows.ResolvedLinks(spark, str(tmp_path / "links"))
        links.follow(orders, customers).awaitTermination()
        uncommit_last_batch(tmp_path / "links")
    edges = [
        (f"i:product_order/no={order_no}", "i:customer/id=0") for order_no in (1, 4)
    ]
    assert_rows(links.read("edges").select("s", "o"), edges)
    assert_rows(links.read("waiting").select("o"), [("i:customer/id=9",)])


def test_unresolved_references_are_not_rewritten(spark, tmp_path):
    order_source, orders = make_streaming_table(
        spark, tmp_path, trade_database(spark)["product_order"]
    )
    customer_source, customers = make_streaming_table(
        spark, tmp_path, trade_database(spark)["customer"]
    )

    def ingest_and_read_pending(source, *records):
        source.land(*records)
        links = rows.ResolvedLinks(spark, str(tmp_path / "links"))
        links.follow(orders, customers).awaitTermination()
        return links.read("waiting")

    initial_files = set(
        ingest_and_read_pending(order_source, (1, 1, 1, 9)).inputFiles()
    )
    ingest_and_read_pending(order_source, (2, 1, 1, 0), (3, 1, 1, 8))
    pending_df = ingest_and_read_pending(customer_source, (0,))
    assert_rows(pending_df.select("o"), [("i:customer/id=9",), ("i:customer/id=8",)])
    assert initial_files and initial_files < set(pending_df.inputFiles())


def test_chunk_batch_scans_landing_times_once(spark, tmp_path):
    # Synthetic test data: the second chunk is intentionally missing an object.
    chunks = {
        "instance-0.ttl": "x:a x:p x:b ,\n\t\tx:c .\n",
        "instance-1.ttl": "x:a x:p\n",
    }
    input_dir = write_test_files(tmp_path / "inbox", chunks)
    landing_rows = [("instance-0.ttl", day, datetime(2020, 1, day)) for day in (1, 2)]
    schema = "file_path string, line_no bigint, landed_at timestamp_ntz"
    make_df(spark, schema, landing_rows).write.parquet(f"{tmp_path}/times")
    landing_times_df = spark.read.parquet(f"{tmp_path}/times")
    merged = files.MergedChunks(spark, f"{tmp_path}/merged", buckets=2)
    with staged_writes() as writes:
        merged.follow(input_dir, landing_times=landing_times_df).awaitTermination()
    assert (
        sum(scan.path.endswith("/times") for write in writes for scan in write.scans)
        == 1
    )
    expected = [("x:b", landing_rows[0][2]), ("x:c", landing_rows[1][2])]
    assert_rows(merged.graph.read().select("o", "first_landed"), expected)
    assert_rows(merged.read("failed"), [("instance-1.ttl", 1, "x:a x:p", 1)])
