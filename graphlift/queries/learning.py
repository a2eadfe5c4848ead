"""Machine learning jobs for the freight depot graph.

Each supervised job holds out entities whose IRI ends in 0 or 5, so that its predictions for
them can be evaluated against the ground truth in the graph.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from graphlift.learning.classes import cluster_entities, predict_classes
from graphlift.learning.duplicates import find_held_out_duplicates
from graphlift.learning.link_prediction import predict_held_out_links
from graphlift.queries.datasets import graph

NUM_SUGGESTED_CLASSES = 6


def _is_held_out(name: Column) -> Column:
    return name.endswith("0") | name.endswith("5")


def predict_entity_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a class for each untyped or held-out entity, training on the other typed entities."""
    return predict_classes(graph(spark, data_dir), _is_held_out(col("s")))


def predict_missing_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the top five sites for each entity whose site link is held out."""
    return predict_held_out_links(
        graph(spark, data_dir), "dp:locatedAt", _is_held_out(col("s"))
    )


def suggest_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster entities by the properties they use, ignoring their declared types."""
    return cluster_entities(graph(spark, data_dir), NUM_SUGGESTED_CLASSES)


def match_duplicate_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate entity pairs, training on the declared pairs that are not held out."""
    return find_held_out_duplicates(graph(spark, data_dir), _is_held_out)
