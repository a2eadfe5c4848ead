"""End-to-end tests that chain CLI commands into typical workflows."""

from pathlib import Path

import pytest

from graphlift.cli import main
from graphlift.operators.calls import CALL_SCHEMA
from graphlift.operators.catalog import describe
from graphlift.operators.triples import TRIPLE_SCHEMA
from graphlift.sources.quad_store import QuadStore
from graphlift.sources.tables import read_parquet
from graphlift.storage.outputs import get_current_run, allocate_run_path
from tests.examples import staff_database
from tests.support import assert_rows, make_df, triples


def write_staff_tables(spark, directory: Path, employee_rows: list[tuple]) -> list:
    database = staff_database(spark, employee_rows)
    describe(database).write.parquet(f"{directory}/db_catalog.parquet")
    database["employee"].rows.write.parquet(f"{directory}/employee.parquet")
    return ["--db", "staff", "--tables", directory]


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    return write_staff_tables(
        spark, tmp_path_factory.mktemp("tables"), [(1, None), (2, 1)]
    )


def run(*args) -> None:
    main(list(map(str, args)))


def test_sparse_export_and_sync_skip_zeros(spark, tmp_path):
    source_args = write_staff_tables(spark, tmp_path / "tables", [(0, None), (1, 0)])
    run("export-ntriples", tmp_path / "out", "--sparse", *source_args)
    run("sync-store", tmp_path / "store", "--sparse", *source_args)
    assert spark.read.text(get_current_run(spark, f"{tmp_path}/out")).count() == 3
    assert QuadStore(spark, f"{tmp_path}/store").log.count() == 3


def test_describe_members_and_lookup_on_indexed_graphs(spark, tmp_path):
    expected = [
        ("outgoing", "instance", "a", "rdf:type", "T"),
        ("outgoing", "instance", "a", "rdf:type", "U"),
        ("outgoing", "instance", "a", "likes", "a"),
        ("incoming", "instance", "a", "likes", "a"),
        ("incoming", "prov", "b", "cites", "a"),
        ("outgoing", "prov", "a", "d:literalRecord", "r"),
        ("record", "prov", "r", "d:usingPred", "likes"),
        ("class", "schema", "U", "rdfs:subClassOf", "V"),
    ]
    unrelated = [
        ("instance", "b", "name", "a", "xsd:string"),
        ("prov", "b", "rdf:type", "T"),
    ]
    unrelated += [
        ("instance", "r", "p", "b"),
        ("schema", "V", "p", "b"),
        ("instance", "T", "p", "b"),
    ]
    quads_df = make_df(
        spark,
        f"graph_name string, {TRIPLE_SCHEMA}",
        [r[1:] for r in expected] + unrelated,
    )
    quads_df.write.parquet(f"{tmp_path}/quads")
    run("index-graphs", tmp_path / "quads", tmp_path / "indexed")
    run("describe-members", tmp_path / "indexed", "T", tmp_path / "out")
    result_df = read_parquet(spark, f"{tmp_path}/out")
    assert_rows(result_df, [("a", *row, None, None) for row in expected])
    run("look-up", tmp_path / "indexed", tmp_path / "out", "V")
    lookup_df = read_parquet(spark, f"{tmp_path}/out").select("role", "s", "o")
    assert_rows(lookup_df, [("outgoing", "V", "b"), ("incoming", "U", "V")])


def test_store_sync_update_rollback_and_export(spark, tmp_path, source):
    store_path = tmp_path / "store"
    calls_path = f"{tmp_path}/calls"
    insert_call = (1, "insert", "uri", "a", "p", "b", None, "g", 2)
    make_df(spark, CALL_SCHEMA, [insert_call]).write.parquet(calls_path)
    run("sync-store", store_path, *source)
    run("apply-calls", store_path, calls_path, "first")
    run("roll-back", store_path, "instance", 1)
    run("compact-log", store_path, 2)
    run("export-nquads", store_path, tmp_path / "out")
    lines_df = spark.read.text(get_current_run(spark, f"{tmp_path}/out") + "/quads")
    assert_rows(lines_df, [("<a> <p> <b> <g> .", "g")])


@pytest.mark.parametrize(
    ("command", "content", "written", "expected"),
    [
        (
            ["convert-dumps", "s"],
            "[dbo].[é]".encode("utf-16le"),
            "scripts/f",
            '"s"."é";\n',
        ),
        (["transcode"], "é".encode("latin-1"), "utf8/f", "é"),
        (
            ["repair-ntriples", "--replace", "_:", "x:"],
            b"_:a <p> <o> .",
            "f",
            "<x:a> <p> <o> .\n",
        ),
    ],
)
def test_file_conversion_commands_write_expected_output(
    spark, tmp_path, command, content, written, expected
):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/f").write_bytes(content)
    run(command[0], tmp_path / "in", tmp_path / "out", *command[1:])
    assert (
        Path(get_current_run(spark, f"{tmp_path}/out"), written).read_text("utf-8")
        == expected
    )


def test_rebuild_mapped_applies_inverse_mapping(spark, tmp_path):
    triples(spark, [("x:a", "old", "x:b")]).write.parquet(f"{tmp_path}/graph")
    triples(spark, [("old", "map:inverse", "x:new")]).write.parquet(
        f"{tmp_path}/axioms"
    )
    paths = (tmp_path / name for name in ("graph", "axioms", "out"))
    run("rebuild-mapped", *paths, "--prefix", "x", "urn:x:")
    (output_file,) = Path(get_current_run(spark, f"{tmp_path}/out")).glob(
        "mapped/*.ttl"
    )
    assert output_file.read_text().endswith("@prefix x: <urn:x:> .\nx:b x:new x:a .\n")


def test_query_store_runs_sql_on_indexed_store(spark, tmp_path, source):
    run("sync-store", tmp_path / "store", *source)
    run("index-dictionary", tmp_path / "store")
    sql = "SELECT DISTINCT iri_term(uri) AS term FROM int_quads JOIN uris ON id = sub"
    run(
        "query-store",
        tmp_path / "store",
        sql,
        tmp_path / "out",
        "--prefix",
        "i",
        "urn:",
    )
    assert_rows(
        read_parquet(spark, f"{tmp_path}/out"),
        [(f"<urn:employee/id={n}>",) for n in "12"],
    )
