"""Test physical plan properties that matter only at scale."""

import re

import pytest
from pyspark.sql.functions import col, lit, when

from graphlift import Database, ForeignKey, Table
from graphlift.operators import conformance, dictionary, history, lift, summaries
from graphlift.operators.catalog import describe
from graphlift.operators.frames import with_running_aggregates
from graphlift.operators.references import referenced_closure
from graphlift.operators.triples import TRIPLE_COLUMNS
from graphlift.queries import references, store
from graphlift.queries.datasets import table, load_warehouse
from graphlift.sources.tables import REPARTITION_TASKS_KEY
from graphlift.storage import scratch
from tests.examples import family_database
from tests.support import assert_rows, make_df, settings, staged_writes, triples

SKEWED_ROW_COUNT = 240_000

# Simulate cluster scale: disable broadcast joins and lower the skew thresholds to catch hot keys.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "48",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
}


def get_executed_plan(df) -> str:
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return execution.executedPlan().toString().partition("== Initial Plan ==")[0]


def make_skewed_df(spark):
    id_col = col("id")
    return spark.range(0, SKEWED_ROW_COUNT, numPartitions=8).withColumn(
        "key", when(id_col % 3 == 0, 0).otherwise(id_col)
    )


def hot_edges(spark):
    skewed_table = Table(
        "t", make_skewed_df(spark), ("id",), (ForeignKey(("key",), "t", ("id",)),)
    )
    return lift.lift_database(Database("d", (skewed_table,)))


def make_skewed_log(spark):
    values = {"pred": 1, "kind": "int", "graph_id": 2, "added": True}
    values["version_no"] = col("val_int") % 7
    log_df = make_skewed_df(spark).toDF("val_int", "sub")
    log_df = log_df.withColumns({name: lit(value) for name, value in values.items()})
    return log_df.to(make_df(spark, history.LOG_SCHEMA).schema)


def hot_decoding(spark):
    uris_df = spark.range(SKEWED_ROW_COUNT).withColumn("uri", col("id").cast("string"))
    return dictionary.decode_snapshot(make_skewed_log(spark), uris_df)


def hot_superseded_values(spark):
    return history.find_superseded_values(make_skewed_log(spark))


def make_skewed_graph(spark):
    names_df = make_skewed_df(spark).selectExpr(
        "string(id) AS id", "string(key) AS key"
    )
    triples_df = names_df.selectExpr(
        "stack(2, key, 'p', id, id, 'rdf:type', 'A')", "string(NULL)", "''"
    )
    return triples_df.toDF(*TRIPLE_COLUMNS)


def hot_conformance(spark):
    axioms_df = make_df(
        spark, "s string, p string, o string", [("p", "rdfs:domain", "A")]
    )
    return conformance.find_violations(make_skewed_graph(spark), axioms_df)


def hot_statistics(spark):
    return summaries.class_property_statistics(make_skewed_graph(spark))


@pytest.mark.parametrize(
    ("job", "key"),
    [
        (hot_edges, "key0"),
        (hot_decoding, "sub"),
        (hot_superseded_values, "slot"),
        (hot_conformance, "s"),
        (hot_statistics, "s"),
    ],
)
def test_skewed_join_key_is_split_across_tasks(spark, job, key):
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        plan = get_executed_plan(job(spark))
    assert f"SortMergeJoin(skew=true) [{key}#" in plan
    assert not re.search("Broadcast|Cartesian|SinglePartition|Python", plan)


def shuffles_by_predicate_or_graph(plan: str) -> list[str]:
    return re.findall(
        r"hashpartitioning\((pred|p_term|graph_id|graph_name)#\d+L?, \d+\)", plan
    )


@pytest.mark.parametrize("predicates", [5, dictionary.MAX_MAP_LITERAL_TERMS + 1])
def test_decode_avoids_shuffle_by_predicate_or_graph(spark, predicates):
    uris_df = spark.range(1, 1_000).withColumn("uri", col("id").cast("string"))
    id_exprs = [
        "id AS sub",
        f"id % {predicates} AS pred",
        "id AS obj",
        "2L AS graph_id",
    ]
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        decoded_df = dictionary.decode(
            spark.range(1, 500).selectExpr(*id_exprs), uris_df
        )
        assert not shuffles_by_predicate_or_graph(get_executed_plan(decoded_df))
    rows = ((str(n), n % predicates) for n in range(1, 500))
    assert_rows(
        decoded_df, [(n, str(p) if p else None, n, "2", p > 0) for n, p in rows]
    )


def test_encode_avoids_shuffle_by_predicate_or_graph(spark):
    uris_df = make_df(
        spark, dictionary.URIS_SCHEMA, enumerate(["s", "p", "g", 'é"\\'], 1)
    )
    rows = [("s", "p", "s", "g"), ("s", 'é"\\', None, "g"), ("s", "p", None, "unknown")]
    changes_df = make_df(
        spark, "sub string, pred string, obj string, graph_name string", rows
    )
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        encoded_df = dictionary.encode(changes_df, uris_df)
        assert not shuffles_by_predicate_or_graph(get_executed_plan(encoded_df))
    assert_rows(
        encoded_df,
        [(1, 2, 1, 3, True), (1, 4, None, 3, True), (1, 2, None, None, False)],
    )


@pytest.fixture
def small_store(spark, tmp_path) -> str:
    """Create a data directory whose log asserts two links and retracts one many versions later."""
    uris = enumerate(["i:a", "i:b", "db:p", "instance"], 1)
    changes = [(1, 2, 1, True), (2, 1, 2, True), (2, 1, 500, False)]
    log = [
        (s, 3, "uri", o, None, None, None, None, 4, *change)
        for s, o, *change in changes
    ]
    make_df(spark, dictionary.URIS_SCHEMA, uris).write.parquet(
        f"{tmp_path}/uris.parquet"
    )
    make_df(spark, history.LOG_SCHEMA, log).write.parquet(
        f"{tmp_path}/quad_log.parquet"
    )
    return str(tmp_path)


def test_graph_as_of_version_avoids_shuffle_by_predicate_or_graph(spark, small_store):
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        snapshot_df = store.graph_as_of_version(spark, small_store)
        assert not shuffles_by_predicate_or_graph(get_executed_plan(snapshot_df))
    assert_rows(
        snapshot_df.select("sub", "obj", "lastver"),
        [("i:a", "i:b", 1), ("i:b", "i:a", 2)],
    )


def test_input_split_size_is_bounded_regardless_of_core_count(spark, tmp_path):
    (tmp_path / "lines").write_bytes(b"\n" * 40_000_000)
    with settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() == 2


def test_sql_views_avoid_shuffle_by_predicate_or_graph(spark, small_store):
    catalog_df = describe(Database("shop", family_database(spark).tables))
    catalog_df.write.parquet(f"{small_store}/db_catalog.parquet")
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        result_df = store.query_store_in_sql(spark, small_store)
        assert not shuffles_by_predicate_or_graph(get_executed_plan(result_df))
    assert_rows(
        result_df.select("graph_name", "is_http", "lastver"), [("instance", True, 1)]
    )


def test_predicates_and_graphs_are_encoded_before_any_shuffle(spark):
    uris_df = make_df(spark, dictionary.URIS_SCHEMA, [(7, "0"), (8, "1")])
    exprs = [
        f"string(id % 2) AS {name}" for name in ("sub", "pred", "obj", "graph_name")
    ]
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        encoded_df = dictionary.encode(spark.range(2).selectExpr(*exprs), uris_df)
        post_shuffle_plan, _, pre_shuffle_plan = get_executed_plan(
            encoded_df
        ).partition("Exchange")
    assert "element_at" in pre_shuffle_plan and "element_at" not in post_shuffle_plan
    assert_rows(encoded_df, [(7, 7, 7, 7, True), (8, 8, 8, 8, True)])


def test_decode_current_quads_avoids_shuffle_by_predicate_or_graph(spark, small_store):
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        links_df = store.decode_current_quads(spark, small_store)
        assert not shuffles_by_predicate_or_graph(get_executed_plan(links_df))
    assert_rows(links_df, [("i:a", "db:p", "i:b", "instance")])


def test_running_aggregates_match_window_over_whole_group(spark):
    rows = [("a", n, None if n % 5 else n) for n in range(-9, 30, 2)] + [("b", 4, 1)]
    result_df = with_running_aggregates(
        make_df(spark, "key string, place bigint, value int", rows),
        "key",
        "place",
        sums={"total": col("value")},
        latest={"last": col("value")},
        block_rows=4,
    )
    expected = []
    for key, position, value in rows:
        preceding = [
            v for k, n, v in rows if k == key and n < position and v is not None
        ]
        expected.append(
            (key, position, value, sum(preceding), preceding[-1] if preceding else None)
        )
    assert_rows(result_df, expected)


def test_table_without_primary_key_is_scanned_and_hashed_once(spark, data_dir):
    plan = get_executed_plan(lift.lift_database(load_warehouse(spark, data_dir)))
    assert len(re.findall(r"FileScan parquet \[l_", plan)) == 1


def test_table_is_repartitioned_only_when_configured(spark, data_dir):
    assert "Exchange" not in get_executed_plan(
        table(spark, data_dir, "lineitem", spread=True)
    )
    with settings(spark, {REPARTITION_TASKS_KEY: "5"}):
        assert table(spark, data_dir, "region", spread=True).rdd.getNumPartitions() == 5


def test_filters_and_projections_are_pushed_down(spark, data_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        diff_plan = get_executed_plan(store.diff_versions(spark, data_dir))
        lookup_plan = get_executed_plan(references.lookup_rows_by_key(spark, data_dir))
    assert "LessThanOrEqual(version_no,150)" in diff_plan
    assert "EqualTo(status,disputed)" in lookup_plan
    assert (
        "struct<product_category:bigint,product_id:bigint,status:string>" in lookup_plan
    )


def test_closure_joins_tables_only_to_reached_keys(spark, tmp_path, monkeypatch):
    def make_parquet_table(name, *foreign_keys):
        df = spark.range(SKEWED_ROW_COUNT).selectExpr("id", "id div 2 AS ref")
        df.write.parquet(f"{tmp_path}/{name}")
        return Table(
            name, spark.read.parquet(f"{tmp_path}/{name}"), ("id",), foreign_keys
        )

    def record_plan(rows, *args, **metrics):
        plans.append(get_executed_plan(rows))
        return original_write(rows, *args, **metrics)

    parent_fk = ForeignKey(("ref",), "parent", ("id",))
    child = make_parquet_table("child", parent_fk)
    plans = []
    original_write = scratch.write_observed
    database = Database("d", (child, make_parquet_table("parent", parent_fk)))
    monkeypatch.setattr(scratch, "write_observed", record_plan)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        closure_df = referenced_closure(
            database, {"child": child.cells.filter(child.cell("id") == 64)}
        )
    assert closure_df.count() == 8
    # Both tables exceed the broadcast threshold, so the broadcast side must be the reached keys.
    assert set(re.findall(r"\w+Join", "".join(plans))) == {"BroadcastHashJoin"}


def test_closure_over_cyclic_tables_writes_only_new_rows_per_iteration(spark):
    def make_table(name, target, offset):
        df = spark.range(4_000).selectExpr("id", f"(id + {offset}) % 4000 AS ref")
        return Table(name, df, ("id",), (ForeignKey(("ref",), target, ("id",)),))

    table_a = make_table("a", "b", 0)
    table_b = make_table("b", "a", 1_000)
    seeds = {"a": table_a.cells.filter(table_a.cell("id") < 100)}
    with staged_writes() as writes:
        closure_df = referenced_closure(Database("d", (table_a, table_b)), seeds)
    assert_rows(closure_df.groupBy("hops").count(), [(hops, 100) for hops in range(8)])
    *iteration_row_counts, total_rows_a, total_rows_b = (write.rows for write in writes)
    assert max(iteration_row_counts) == 100 and total_rows_a == total_rows_b == 400
