"""Test scratch space, output publishing, table transactions, and file listing and writing."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlsplit

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, input_file_name, lit, raise_error, when

from graphlift.concurrency import run_concurrently
from graphlift.sources import files, pieces
from graphlift.storage import outputs, scratch
from graphlift.storage.table_set import TableSet, TableSpec
from tests.support import (
    assert_rows,
    make_df,
    make_lines_df,
    write_test_files,
    collect_rows,
    settings,
)

COUNTS_SCHEMA = "key string, n bigint"
TABLE_SPECS = {
    "plain": TableSpec(COUNTS_SCHEMA),
    "totals": TableSpec(COUNTS_SCHEMA, {"bucket": "pmod(hash(key), 64)"}),
    "by_n": TableSpec(COUNTS_SCHEMA, {"n": "n"}),
}


def test_scratch_folder_uses_checkpoint_dir_and_is_deleted_on_scope_exit(spark):
    with scratch.scratch_scope():
        (scratch_uri,) = run_concurrently(
            spark, lambda: scratch.create_scratch_folder(spark)
        )
        scratch_dir = Path(urlsplit(scratch_uri).path)
        assert scratch_dir.is_dir()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert scratch_dir.parent == Path(urlsplit(checkpoint_dir).path)
    assert scratch_dir.parent.is_dir() and not scratch_dir.exists()


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_scratch_folder_requires_checkpoint_dir_on_cluster(master):
    session = Mock(**{"conf.get.return_value": None, "sparkContext.master": master})
    session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.create_scratch_folder(session)


def test_only_completed_runs_are_published(spark, tmp_path):
    output = str(tmp_path)
    (tmp_path / "unrelated.txt").write_text("stays")
    with pytest.raises(FileNotFoundError):
        outputs.get_current_run(spark, output)
    with outputs.publish(spark, output) as first_run:
        Path(first_run).mkdir()
    with pytest.raises(InterruptedError), outputs.publish(
        spark, output
    ) as interrupted_run:
        Path(interrupted_run).mkdir()
        raise InterruptedError
    assert outputs.get_current_run(spark, output) == first_run
    with outputs.publish(spark, output) as latest_run:
        assert outputs.list_superseded_runs(spark, output) == []
    assert (
        outputs.get_current_run(spark, output)
        == outputs.resolve_read_path(spark, output)
        == latest_run
    )
    assert outputs.resolve_read_path(spark, f"{output}/a/b") == f"{latest_run}/a/b"
    assert outputs.list_superseded_runs(spark, output) == [first_run, interrupted_run]
    assert (tmp_path / "unrelated.txt").exists()


def test_interrupted_transaction_rolls_back(spark, tmp_path):
    tables = TableSet(spark, str(tmp_path), TABLE_SPECS)
    df = make_df(spark, COUNTS_SCHEMA, [("a", 1)])
    with tables.transaction():
        tables.append("plain", df)
    with pytest.raises(InterruptedError), tables.transaction():
        tables.replace("plain", df.limit(0))
        tables.append("totals", df)
        tables.marks["done"] = 1
        raise InterruptedError
    for reader in (tables, TableSet(spark, str(tmp_path), TABLE_SPECS)):
        assert_rows(reader.read("plain"), [("a", 1)])
        assert_rows(reader.read("totals"), [])
        assert reader.marks == {}


def test_second_commit_of_concurrent_writers_fails(spark, tmp_path):
    slow_writer, fast_writer = (
        TableSet(spark, str(tmp_path), TABLE_SPECS) for _ in range(2)
    )
    with pytest.raises(FileExistsError), slow_writer.transaction():
        slow_writer.marks["writer"] = 1
        with fast_writer.transaction():
            fast_writer.marks["writer"] = 2
    assert slow_writer.marks == {"writer": 2}


def test_upsert_merges_rows_and_rewrites_only_affected_partitions(spark, tmp_path):
    def upsert(specs, *rows):
        tables = TableSet(spark, str(tmp_path), specs)
        with tables.transaction():
            batch_df = make_df(spark, COUNTS_SCHEMA, rows)
            tables.upsert(
                "totals",
                batch_df,
                lambda df: df.groupBy("key").agg(F.sum("n").alias("n")),
            )
        return tables.read("totals").inputFiles()

    (untouched_file,) = upsert(TABLE_SPECS, ("once", 1))
    for i in range(3):
        data_files = upsert(TABLE_SPECS, (None, 1), (None, 1), (str(i % 2), i))
    assert untouched_file in data_files and sorted(upsert(TABLE_SPECS)) == sorted(
        data_files
    )
    assert_rows(
        spark.read.parquet(*data_files), [("once", 1), (None, 6), ("0", 2), ("1", 1)]
    )
    with pytest.raises(ValueError, match="partitions"):
        upsert(
            {"totals": TableSpec(COUNTS_SCHEMA, {"half": "pmod(hash(key), 2)"})},
            ("a", 1),
        )


def test_drop_partition_is_metadata_only(spark, tmp_path):
    make_df(spark, COUNTS_SCHEMA, [("shared", 1), ("shared", 2)]).write.parquet(
        f"{tmp_path}/given"
    )
    tables = TableSet(spark, f"{tmp_path}/tables", TABLE_SPECS)
    with tables.transaction():
        tables.adopt("by_n", f"{tmp_path}/given")
        tables.append(
            "by_n", make_df(spark, COUNTS_SCHEMA, [("a", 1), ("b", 11), ("c", None)])
        )
    files_before = set(tmp_path.rglob("*.parquet"))
    with tables.transaction():
        tables.drop_partition("by_n", 1)
    assert set(tmp_path.rglob("*.parquet")) == files_before
    with tables.transaction():
        tables.append("by_n", make_df(spark, COUNTS_SCHEMA, [("again", 1)]))
    assert_rows(
        tables.read("by_n"), [("shared", 2), ("b", 11), ("c", None), ("again", 1)]
    )


def test_list_files_includes_hidden_files_and_only_current_runs(spark, tmp_path):
    names = ["empty", "_under", ".dot/f", "run-20250101/f"]
    write_test_files(
        tmp_path, dict.fromkeys([*names, "_SUCCESS", ".empty.crc", "_temporary/f"], "")
    )
    for name in ("superseded", "current"):
        with outputs.publish(spark, f"{tmp_path}/out") as run:
            write_test_files(Path(run), {name: "x"})
    for output in ("out", "never"):
        write_test_files(
            Path(outputs.allocate_run_path(spark, f"{tmp_path}/{output}")),
            {"unpublished": "x"},
        )
    listing_df = pieces.list_files(spark, str(tmp_path))
    assert_rows(listing_df.select("file_path"), zip([*names, "out/current"]))


def test_list_files_distributes_directory_traversal_across_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(pieces, "_ENTRIES_PER_BATCH", 7)
    names = [f"d{n % 40}/e{n % 3}/{n}.sql" for n in range(200)] + [
        f"flat/{n}" for n in range(30)
    ]
    write_test_files(tmp_path, {name: name for name in names})
    (tmp_path / "nothing").mkdir()
    (tmp_path / "broken link").symlink_to(tmp_path / "gone")
    listing_df = pieces.list_files(spark, str(tmp_path))
    assert_rows(
        listing_df.select("file_path", "length"), [(name, len(name)) for name in names]
    )
    counts_per_task_df = listing_df.groupBy(input_file_name()).count()
    assert counts_per_task_df.agg(F.max("count")).first()[0] < len(names) / 4


def test_file_names_are_escaped_to_prevent_collisions_and_path_traversal(
    spark, tmp_path
):
    names = ["../up", "/root", "a//b", "a/./b", "_hidden", "%5Fhidden", "c:d", "c%3Ad"]
    names += ["", "%", "e/"]
    folder = tmp_path / "out"
    files.write_lines(
        make_lines_df(spark, {name: [name] for name in names}), str(folder), "line_text"
    )
    assert list(tmp_path.iterdir()) == [folder]
    assert_rows(pieces.read_lines(spark, str(folder)).select("line_text"), zip(names))


def test_failed_task_leaves_no_partial_file_and_retry_is_idempotent(spark, tmp_path):
    def write(content):
        files.write_files(
            spark.range(0, 50, numPartitions=1), str(tmp_path), lit("f"), content
        )

    failing_content = when(col("id") < 40, "x").otherwise(raise_error("lost"))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        with pytest.raises(PySparkException, match="lost"):
            write(failing_content)
        assert not (tmp_path / "f").exists()
        for _ in range(2):
            write(lit("x"))
    assert (tmp_path / "f").read_text() == "x" * 50


def test_writing_same_file_from_two_tasks_raises(spark, tmp_path):
    with pytest.raises(ValueError, match="not adjacent"):
        files.write_files(
            spark.range(0, 2, numPartitions=2), str(tmp_path), lit("f"), lit("x")
        )


def test_large_file_is_written_as_single_file_and_read_in_splits(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(files, "LINES_PER_TASK", 200)
    lines = [f"line\r{number} é" if number % 7 else "" for number in range(2_500)]
    lines_df = make_lines_df(spark, {"d/f.nt": lines}).repartition(4)
    files.write_lines(lines_df, str(tmp_path), "line_text")
    (output_file,) = tmp_path.glob("d/*")
    assert output_file.read_bytes().decode() == "".join(f"{line}\n" for line in lines)
    result_df = pieces.read_lines(spark, str(tmp_path), piece_bytes=2_000)
    assert_rows(result_df.drop("landed_at"), collect_rows(lines_df))
