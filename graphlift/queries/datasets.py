"""Loaders and key definitions for the input tables of the predefined jobs."""

from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from graphlift.concurrency import run_concurrently
from graphlift.model import Database, ForeignKey, Table
from graphlift.session import configure
from graphlift.sources.quad_store import QuadStore
from graphlift.sources.tables import read_parquet
from graphlift.storage.scratch import create_scratch_folder
from graphlift.vocabulary import DEFAULT_BASE, INSTANCE_GRAPH, database_namespaces

SHOP = "shop"
WAREHOUSE = "warehouse"

# Namespace prefixes for the shop graphs, the depot ontology and the market ontology it maps to.
NAMESPACES = {
    **database_namespaces(SHOP),
    "dp": f"{DEFAULT_BASE}depot#",
    "m": f"{DEFAULT_BASE}market#",
}


class Keys(NamedTuple):
    """A table's primary and foreign keys, which Parquet files cannot declare."""

    primary: tuple[str, ...] = ()
    foreign: tuple[ForeignKey, ...] = ()


def _foreign_key(column: str, ref_table: str, ref_column: str) -> ForeignKey:
    return ForeignKey((column,), ref_table, (ref_column,))


SHOP_KEYS = {
    "src_customer": Keys(("id",), (_foreign_key("referrer_id", "src_customer", "id"),)),
    "src_product": Keys(("category", "id")),
    "src_order": Keys(
        ("order_no",),
        (
            ForeignKey(
                ("product_category", "product_id"), "src_product", ("category", "id")
            ),
            _foreign_key("customer_id", "src_customer", "id"),
            _foreign_key("payer_id", "src_customer", "id"),
        ),
    ),
    "src_note": Keys(foreign=(_foreign_key("order_no", "src_order", "order_no"),)),
}

WAREHOUSE_KEYS = {
    "region": Keys(("r_regionkey",)),
    "nation": Keys(
        ("n_nationkey",), (_foreign_key("n_regionkey", "region", "r_regionkey"),)
    ),
    "customer": Keys(
        ("c_custkey",), (_foreign_key("c_nationkey", "nation", "n_nationkey"),)
    ),
    "supplier": Keys(
        ("s_suppkey",), (_foreign_key("s_nationkey", "nation", "n_nationkey"),)
    ),
    "part": Keys(("p_partkey",)),
    "orders": Keys(
        ("o_orderkey",), (_foreign_key("o_custkey", "customer", "c_custkey"),)
    ),
    "lineitem": Keys(
        foreign=(
            _foreign_key("l_orderkey", "orders", "o_orderkey"),
            _foreign_key("l_partkey", "part", "p_partkey"),
            _foreign_key("l_suppkey", "supplier", "s_suppkey"),
        )
    ),
}

TEXT_KEYS = {"documents": Keys(("doc_id",)), "pages": Keys(("page_id",))}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read a table from ``data_dir``. For ``spread``, see :func:`read_parquet`."""
    return read_parquet(configure(spark), table_path(data_dir, name), spread)


def database(
    spark: SparkSession,
    data_dir: str,
    name: str,
    keys: Mapping[str, Keys],
    spread: bool = False,
) -> Database:
    """Load the tables named in ``keys`` as one database."""
    dfs = run_concurrently(
        spark,
        *(partial(table, spark, data_dir, table_name, spread) for table_name in keys),
    )
    tables = (
        Table(table_name, df, *keys[table_name]) for table_name, df in zip(keys, dfs)
    )
    return Database(name, tuple(tables))


def shop(spark: SparkSession, data_dir: str, spread: bool = False) -> Database:
    """Load the shop database: customers, products, orders and notes."""
    return database(spark, data_dir, SHOP, SHOP_KEYS, spread)


def load_warehouse(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str] = tuple(WAREHOUSE_KEYS),
    spread: bool = False,
) -> Database:
    """Load the warehouse star schema, or a subset of its tables."""
    keys = {name: WAREHOUSE_KEYS[name] for name in tables}
    return database(spark, data_dir, WAREHOUSE, keys, spread)


def graph(
    spark: SparkSession, data_dir: str, graph_name: str = INSTANCE_GRAPH
) -> DataFrame:
    """Read the triples of one depot graph, including duplicates."""
    triples = table(spark, data_dir, "graph_triples")
    return triples.filter(col("graph_name") == graph_name).drop("graph_name")


def copy_store(spark: SparkSession, data_dir: str) -> QuadStore:
    """Copy the quad store to a scratch directory so that a job can modify it."""
    uris_path = table_path(data_dir, "uris")
    log_path = table_path(data_dir, "quad_log")
    return QuadStore.copy_of(
        configure(spark), uris_path, log_path, create_scratch_folder(spark)
    )


def axioms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the depot and market ontologies and the depot-to-market mapping rules."""
    return table(spark, data_dir, "graph_axioms").select("s", "p", "o")
