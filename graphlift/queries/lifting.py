"""Individual steps of a relational-to-RDF lift, and profiling reports for planning one."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, count, lit, size

from graphlift.operators import lift, profiling, unique_keys
from graphlift.operators.conformance import with_first_violation
from graphlift.operators.frames import union_all
from graphlift.operators.ontology import derive_ontology
from graphlift.operators.triples import links
from graphlift.queries.datasets import SHOP, shop, table, load_warehouse
from graphlift.storage.scratch import materialize
from graphlift.vocabulary import class_iri, column_property, link_property


def mint_row_iris(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IRI, class and source row count for each shop entity."""
    return union_all(
        source.entities.select(
            "iri",
            lit(source.name).alias("table_name"),
            lit(class_iri(source.name)).alias("class_iri"),
            "source_rows",
        )
        for source in shop(spark, data_dir)
    )


def lift_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shop's full instance graph as a DataFrame without writing any output."""
    return lift.lift_database(shop(spark, data_dir, spread=True)).drop("lang")


def lift_nonempty_literals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shop's literal triples, excluding zero, false and empty values."""
    tables = shop(spark, data_dir, spread=True)
    return union_all(
        lift.literal_triples(source, sparse=True) for source in tables
    ).drop("lang")


def lift_fk_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shop's foreign key edges with their source columns."""
    return union_all(map(lift.link_edges, lift.get_all_links(shop(spark, data_dir))))


def missing_cell_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null cells and the cells a sparse lift would drop for each shop column."""
    return union_all(map(profiling.missing_cells, shop(spark, data_dir)))


def estimate_export_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the instance and provenance triple counts for each shop table."""
    return profiling.estimate_triple_counts(shop(spark, data_dir))


def discover_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer likely foreign keys in the star schema from column values alone."""
    return profiling.discover_foreign_keys(load_warehouse(spark, data_dir, spread=True))


def discover_identity_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer minimal unique keys for the star schema's tables from column values alone."""
    return unique_keys.discover_keys(load_warehouse(spark, data_dir)).select(
        "table_name",
        array_join("key_columns", ",").alias("key_columns"),
        size("key_columns").alias("key_size"),
        "has_nulls",
        "proposed",
    )


def check_lifted_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the lifted shop graph against its derived ontology and count triples per predicate.

    Violations occur only when the catalog is inconsistent with the data files.
    """
    catalog = table(spark, data_dir, "db_catalog").filter(col("db_name") == SHOP)
    ontology = materialize(derive_ontology(catalog, declare_key_literals=True))
    graph = materialize(lift.lift_database(shop(spark, data_dir, spread=True)))
    validation_results = with_first_violation(graph, ontology.select("s", "p", "o"))
    return validation_results.groupBy("p", "violation").agg(count("*").alias("triples"))


def orders_per_region_via_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders and customers with orders per region, using only the lifted triples.

    Each relationship is many-to-one, so counts are pre-aggregated at each hop and no join has
    to process individual orders.
    """
    tables = load_warehouse(
        spark, data_dir, ["region", "nation", "customer", "orders"], spread=True
    )
    graph = materialize(lift.lift_database(tables))

    def get_edges_to(table_name: str) -> DataFrame:
        return links(graph, link_property(table_name, tables[table_name].primary_key))

    is_region_name = col("p") == column_property("region", "r_name")
    counts = (
        get_edges_to("customer")
        .groupBy(col("o").alias("s"))
        .agg(count("*").alias("order_count"), lit(1).alias("customer_count"))
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("order_count", "customer_count")]
    for edges in (
        get_edges_to("nation"),
        get_edges_to("region"),
        graph.filter(is_region_name),
    ):
        counts = counts.join(edges, "s").groupBy(col("o").alias("s")).agg(*sum_exprs)
    return counts.withColumnRenamed("s", "r_name")
