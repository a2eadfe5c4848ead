"""Metadata queries across all databases in the ``db_catalog`` table."""

from pyspark.sql import DataFrame, SparkSession

from graphlift.operators import catalog
from graphlift.operators.provenance import catalog_provenance
from graphlift.plans.export import export_ontologies
from graphlift.queries.datasets import table
from graphlift.storage.scratch import create_scratch_folder


def catalog_base_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the base tables that a lift would read, with the columns that identify their rows."""
    return catalog.base_tables(table(spark, data_dir, "db_catalog"))


def catalog_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's XSD datatype, nullability and primary key membership."""
    return catalog.column_types(table(spark, data_dir, "db_catalog"))


def catalog_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all foreign keys, assembled from their per-column catalog entries."""
    return catalog.foreign_keys(table(spark, data_dir, "db_catalog"))


def table_load_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's topological load level (parents first), flagging tables blocked by a cycle."""
    return catalog.load_order(table(spark, data_dir, "db_catalog"))


def derive_ontology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an OWL ontology per database as Turtle, and return the triples."""
    return export_ontologies(
        table(spark, data_dir, "db_catalog"), create_scratch_folder(spark)
    )


def provenance_of_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the provenance nodes of all databases, tables and columns."""
    return catalog_provenance(table(spark, data_dir, "db_catalog")).drop("lang")
