"""Prefix filtering to split LSH buckets skewed by boilerplate, without losing any matching pair.

Texts with a common template share many bands without being duplicates, and comparing them all is
quadratic. With shingles in a global order, rarest first, two sets that meet the threshold must
share a shingle in their prefixes. It lies in a short prefix (the *head*) of the smaller set and in
a longer prefix of the other (Bayardo, Ma and Srikant, 2007). Distinguishing shingles sort first, so
most templated texts have no candidates, or only a few in the small bucket of a rare shingle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_or,
    call_function,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    isnull,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from graphlift.llm.frames import materialize_lookup_table
from graphlift.llm.tiles import as_ratio
from graphlift.storage.scratch import materialize

# A text with more shared prefix shingles than this is cheaper to leave in its band buckets.
_MAX_BUCKETS = 256


def split_skewed_buckets(
    skewed_df: DataFrame,
    shingle_sets: DataFrame,
    threshold: float,
    max_bucket_docs: int,
) -> DataFrame:
    """Return rebucketed ``bucket``, ``doc_id`` and ``component`` rows, preserving matching pairs.

    ``shingle_sets`` holds the ``shingles`` and ``component`` of each document in ``skewed_df``. A
    shingle shared by at most ``max_bucket_docs`` prefixes gets its own bucket. Documents with a
    more frequent one stay in their original buckets and are marked ``passive`` unless it is in
    their head. Two passive documents need not be compared.
    """
    postings = materialize(_get_shared_prefix_shingles(shingle_sets, threshold))
    is_small = (count("doc_id") <= max_bucket_docs) & (F.max("length") <= _MAX_BUCKETS)
    # Shingles that occur in exactly the same documents share a bucket.
    shingle_bucket = when(is_small, bit_xor(xxhash64("doc_id"))).alias("bucket")
    has_candidates = (bool_or("in_head") & _has_multiple_components()).alias(
        "joins_some"
    )
    shingles = (
        postings.groupBy("shingle")
        .agg(shingle_bucket, has_candidates)
        .filter("joins_some")
    )
    candidates = postings.join(materialize_lookup_table(shingles), "shingle")
    retained_by_doc = candidates.filter(isnull("bucket")).groupBy("doc_id")
    passive_flags = retained_by_doc.agg((~bool_or("in_head")).alias("passive"))
    rebucketed = candidates.dropna(subset="bucket").select(skewed_df.columns).distinct()
    return skewed_df.join(passive_flags, "doc_id").unionByName(
        rebucketed.withColumn("passive", lit(False))
    )


def _has_multiple_components() -> Column:
    return F.min("component") != F.max("component")


def _get_shared_prefix_shingles(shingle_sets: DataFrame, threshold: float) -> DataFrame:
    """Return each prefix ``shingle`` shared with another component. All others rank as rarest."""
    text_keys = ["doc_id", "component", "text", "size"]
    with_size = shingle_sets.withColumns(
        {"text": xxhash64("shingles"), "size": size("shingles")}
    )
    postings = materialize(with_size).select(
        *text_keys, explode("shingles").alias("shingle")
    )
    frequencies = postings.groupBy("shingle").agg(
        when(_has_multiple_components(), count("*")).alias("uses")
    )
    shared_shingles = sort_array(collect_list(struct("uses", "shingle")))[
        "shingle"
    ].alias("shared")
    threshold_num, threshold_den = as_ratio(threshold)

    def prefix_length(num: int, den: int) -> Column:
        min_overlap = call_function(
            "div", col("size").cast("long") * num + den - 1, lit(den)
        )
        return greatest(size("shared") - min_overlap + 1, lit(0)).cast("int")

    prefix = posexplode(F.slice("shared", 1, col("length"))).alias("place", "shingle")
    return (
        postings.join(materialize_lookup_table(frequencies.dropna()), "shingle")
        .groupBy(text_keys)
        .agg(shared_shingles)
        .withColumns(
            {
                "length": prefix_length(threshold_num, threshold_den),
                "head": prefix_length(2 * threshold_num, threshold_den + threshold_num),
            }
        )
        .select("doc_id", "component", "length", "head", prefix)
        .groupBy("shingle", "doc_id", "component")
        .agg(
            F.max("length").alias("length"),
            expr("bool_or(place < head)").alias("in_head"),
        )
    )
