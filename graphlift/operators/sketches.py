"""Approximate statistics from fixed-size sketches, built per task to avoid shuffling terms."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    least,
    lit,
    octet_length,
    percentile_approx,
    pmod,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    xxhash64,
)

from graphlift.operators.frames import union_all
from graphlift.operators.triples import has_iri_object

# 2**14 registers or samples give a standard error of 0.8 %.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p50_bytes": 0.5, "p90_bytes": 0.9, "p99_bytes": 0.99}

_PAIRING_TILES = 32


def predicate_cardinalities(quads: DataFrame) -> DataFrame:
    """Return row counts and HyperLogLog subject and object cardinalities per graph and predicate."""

    def estimate_distinct(*columns: Column | str) -> Column:
        return hll_sketch_estimate(hll_sketch_agg(xxhash64(*columns), SKETCH_BITS))

    # xxhash64 skips nulls, so include an explicit flag for a null datatype.
    object_count = estimate_distinct("o", has_iri_object(), "datatype", "lang")
    return quads.groupBy("graph_name", "p").agg(
        count("*").alias("row_count"),
        estimate_distinct("s").alias("subjects"),
        object_count.alias("objects"),
    )


def literal_lengths(quads: DataFrame) -> DataFrame:
    """Return the literal count and the maximum and quantile byte lengths per graph and predicate."""
    byte_length = octet_length("o").cast("bigint")
    quantiles = percentile_approx(
        byte_length, list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        quads.filter(~has_iri_object())
        .groupBy("graph_name", "p")
        .agg(
            count("*").alias("literals"),
            F.max(byte_length).alias("max_bytes"),
            *(
                quantiles[position].alias(name)
                for position, name in enumerate(QUANTILES)
            ),
        )
    )


def find_heavy_hitters(
    log: DataFrame, roles: Sequence[str], inverse_support: int = 1_000
) -> DataFrame:
    """Return counts for IDs making up at least ``1 / inverse_support`` of a column's non-null values.

    A frequent-items sketch yields at most ``2 * inverse_support`` candidates, including every heavy
    hitter. This bounds the broadcast for the second scan, which counts only those candidates.
    """
    role_counts = []
    for role in roles:
        ids = log.select(col(role).alias("id")).dropna()
        frequent_items = ids.freqItems(["id"], support=1 / (2 * inverse_support))
        candidates = frequent_items.select(explode("id_freqItems").alias("candidate"))
        role_counts.append(
            ids.join(broadcast(candidates), col("id") == col("candidate"), "left")
            .groupBy(lit(role).alias("term_role"), col("candidate").alias("id"))
            .agg(count("*").alias("log_rows"))
        )
    total = F.sum("log_rows").over(Window.partitionBy("term_role"))
    flagged = union_all(role_counts).withColumn(
        "hot", col("log_rows") * inverse_support >= total
    )
    return flagged.filter("hot").drop("hot").dropna()


def estimate_graph_overlap(log: DataFrame) -> DataFrame:
    """Estimate the Jaccard similarity of asserted subjects for each pair of graphs.

    The log is first aggregated to one theta sketch per graph. The result has one row per pair;
    hashing graphs into buckets distributes those rows evenly using an equi-join.
    """
    sketches = (
        log.filter("added")
        .groupBy("graph_id")
        .agg(theta_sketch_agg("sub", SKETCH_BITS).alias("subjects"))
    )
    hash_bucket = pmod(F.hash("graph_a"), lit(_PAIRING_TILES))
    all_buckets = explode(sequence(lit(0), lit(_PAIRING_TILES - 1)))
    pairs = (
        sketches.toDF("graph_a", "a")
        .withColumn("tile", hash_bucket)
        .join(sketches.toDF("graph_b", "b").withColumn("tile", all_buckets), "tile")
        .filter(col("graph_a") < col("graph_b"))
    )
    union_size = theta_sketch_estimate(theta_union("a", "b", SKETCH_BITS))
    intersection_size = theta_sketch_estimate(theta_intersection("a", "b"))
    jaccard = least(intersection_size / union_size, lit(1.0))
    return pairs.select(
        "graph_a",
        "graph_b",
        jaccard.alias("jaccard"),
        union_size.alias("subjects_in_either"),
    )
