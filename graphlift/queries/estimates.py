"""Approximate statistics for the depot graph and the store's quad log."""

from pyspark.sql import DataFrame, SparkSession

from graphlift.operators import sketches
from graphlift.queries.datasets import table


def approx_predicate_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct subjects and objects per predicate."""
    return sketches.predicate_cardinalities(table(spark, data_dir, "graph_triples"))


def approx_literal_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate typical length and maximum length of literals per predicate."""
    return sketches.literal_lengths(table(spark, data_dir, "graph_triples"))


def approx_hot_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: subjects and objects that account for at least 0.1% of the quad log."""
    return sketches.find_heavy_hitters(
        table(spark, data_dir, "quad_log"), ["sub", "obj"]
    )


def approx_graph_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the subject overlap between each pair of graphs in the store."""
    return sketches.estimate_graph_overlap(table(spark, data_dir, "quad_log"))
