"""Classify and cluster entities by their predicate profiles."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrays_zip,
    col,
    count,
    count_if,
    lit,
    map_keys,
    map_values,
    size,
)

from graphlift.learning.features import (
    FeatureEncoder,
    classify,
    build_predicate_profiles,
)
from graphlift.operators.triples import links
from graphlift.storage.scratch import ScratchTable, materialize
from graphlift.vocabulary import RDF_TYPE


def predict_classes(triples: DataFrame, held_out: Column) -> DataFrame:
    """Return a ``predicted_class`` and ``confidence`` for each untyped or held-out subject.

    ``held_out`` is a condition on ``s``. Matching subjects are excluded from training, so their
    ``known_class`` can be used to evaluate the model. A subject with several classes is labelled
    with the lexicographically smallest.
    """
    known_class = col("known_class")
    labels_df = (
        links(triples, RDF_TYPE).groupBy("s").agg(F.min("o").alias("known_class"))
    )
    is_train = known_class.isNotNull() & ~held_out
    table = ScratchTable()
    subjects_df = table.save(
        build_predicate_profiles(triples).join(labels_df, "s", "left"),
        examples=count_if(is_train),
    )
    inference_df = subjects_df.filter(~is_train)
    if table.metrics["examples"]:
        scored_df = classify(
            subjects_df.filter(is_train).withColumn("answer", known_class), inference_df
        )
    else:
        scored_df = inference_df.withColumn(
            "chances", lit(None).cast("map<string, double>")
        )
    top_prediction = array_max(arrays_zip(map_values("chances"), map_keys("chances")))
    return scored_df.select(
        "s",
        known_class,
        top_prediction["1"].alias("predicted_class"),
        top_prediction["0"].alias("confidence"),
    )


def cluster_entities(triples: DataFrame, max_clusters: int, seed: int = 0) -> DataFrame:
    """Cluster subjects by predicate profile with k-means, into at most ``max_clusters`` clusters.

    Identical profiles are first aggregated into one weighted point, so each iteration processes
    far fewer rows than there are entities.
    """
    table = ScratchTable()
    subjects_df = table.save(build_predicate_profiles(triples), subjects=count("*"))
    if table.metrics["subjects"]:
        profiles_df = materialize(subjects_df.groupBy("traits").count())
        encoder = FeatureEncoder(profiles_df)
        model = KMeans(k=max_clusters, weightCol="count", seed=seed).fit(
            encoder.encode(profiles_df)
        )
        clustered_df = model.transform(encoder.encode(subjects_df))
    else:
        clustered_df = subjects_df.withColumn("prediction", lit(0))
    return clustered_df.select(
        "s", size("traits").alias("profile_size"), col("prediction").alias("cluster_no")
    )
