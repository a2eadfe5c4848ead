"""Mix sources to target weights using systematic sampling.

Each document has an expected copy count of ``target / source_size``. These counts are accumulated
within each source and shifted by one random offset, and a document is sampled once for each integer
its interval crosses. Documents are sorted by size, so the sampled word count of a source is within
one document of its target. Documents that make up a large fraction of their source are sampled
first, and the rate for the rest is adjusted to compensate for their sampling error.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from graphlift.llm.frames import join_null_safe, rank_within, word_count
from graphlift.operators.frames import create_local_df
from graphlift.storage.scratch import materialize

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]

SIZEABLE_SHARE = 0.04

_OFFSET_STEPS = 1 << 30


def named_weights(weights: Mapping[str | None, float]) -> Weighting:
    """Assign weights by source name. Unlisted sources are excluded from the mix."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weights_df = create_local_df(
            sources.sparkSession, weights.items(), "source string, weight double"
        )
        return join_null_safe(sources, weights_df, ["source"])

    return add_weights


def round_robin_weights(pattern: Sequence[float]) -> Weighting:
    """Assign weights round-robin to sources sorted by code point, with nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked = rank_within(sources, [], [col("source").asc_nulls_last()])
        pattern_index = (col("rank") % len(pattern)).cast("int")
        weight = get(lit([float(value) for value in pattern]), pattern_index)
        return ranked.withColumn("weight", weight).drop("rank")

    return add_weights


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    budget: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
    sizeable_share: float = SIZEABLE_SHARE,
) -> DataFrame:
    """Compute the number of copies to sample for each row of ``doc_id``, ``source`` and ``text``.

    Allocates ``budget`` times the corpus word count across sources by weight. Each source is capped
    at ``max_epochs`` times its size, and the excess is redistributed to sources below their cap.
    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``copies`` and ``taken``
    (sampled words) for each row, independent of partitioning. Sampling error from documents above
    ``sizeable_share`` of their source is compensated for; at 1, all are sampled at the same rate.

    Null is a valid source or ID. Null or blank text has size 0, and sources with no words are not
    sampled. Size ties are broken by a seeded hash of the ID. Rows with the same ID, source and size
    are all counted and get the same number of copies. Other columns are ignored, and empty input
    yields empty output. Only the word count of a text is used, regardless of its length.
    """
    units = _sample(docs, weighting, budget, max_epochs, seed, sizeable_share)
    per_row = units.withColumn("row", explode(sequence(lit(1), "n_rows")))
    sampled_words = (col("copies") * col("size")).alias("taken")
    return per_row.select(
        "doc_id", "source", "size", "source_size", "target", "copies", sampled_words
    )


def mix(
    docs: DataFrame,
    weighting: Weighting,
    budget: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
    sizeable_share: float = SIZEABLE_SHARE,
) -> DataFrame:
    """Replicate each row according to :func:`plan_mix`, numbering copies from 1 in ``epoch``.

    All columns are preserved, but an existing ``epoch`` column is replaced.
    """
    units = _sample(docs, weighting, budget, max_epochs, seed, sizeable_share)
    sampled = (
        units.filter("copies > 0")
        .select("doc_id", "source", "size", "copies")
        .alias("unit")
    )
    join_conditions = [
        col(f"doc.{key}").eqNullSafe(col(f"unit.{key}")) for key in ("doc_id", "source")
    ]
    joined = (
        docs.drop("epoch")
        .alias("doc")
        .join(sampled, [*join_conditions, word_count("doc.text") == col("unit.size")])
    )
    return joined.select(
        "doc.*", explode(sequence(lit(1), "unit.copies")).alias("epoch")
    )


def _sample(
    docs: DataFrame,
    weighting: Weighting,
    budget: float,
    max_epochs: int,
    seed: int,
    sizeable_share: float,
) -> DataFrame:
    doc_sizes = docs.select("doc_id", "source", word_count("text").alias("size"))
    units = materialize(
        doc_sizes.groupBy(*doc_sizes.columns).agg(count(lit(1)).alias("n_rows"))
    )
    n_words = col("size") * col("n_rows")
    sources = materialize(
        units.groupBy("source").agg(F.sum(n_words).alias("source_size"))
    )
    targets = _allocate_budget(materialize(weighting(sources)), budget, max_epochs)
    sort_keys = [n_words.desc(), xxhash64("doc_id", lit(seed)), "doc_id", "size"]
    ranked = join_null_safe(
        rank_within(units, ["source"], sort_keys), targets, ["source"]
    )

    is_large = n_words > sizeable_share * col("source_size")
    initial_copies = _systematic_sample_count(col("target") / col("source_size"), seed)
    remaining = (
        ranked.filter(is_large)
        .groupBy("source")
        .agg(
            (F.max("target") - F.sum(initial_copies * n_words)).alias("target_left"),
            (F.max("source_size") - F.sum(n_words)).alias("size_left"),
        )
    )
    rate = try_divide(
        coalesce("target_left", "target"), coalesce("size_left", "source_size")
    )
    expected_copies = least(greatest(rate, lit(0)), lit(max_epochs))
    copies = when(is_large, initial_copies).otherwise(
        _systematic_sample_count(expected_copies, seed)
    )
    return join_null_safe(ranked, materialize(remaining), ["source"]).withColumn(
        "copies", copies
    )


def _allocate_budget(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Allocate words by weighted water-filling, redistributing the excess from capped sources."""
    cap = col("source_size") * max_epochs
    weight = greatest("weight", lit(0.0))
    words_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = cap <= weight * words_per_weight
        n_capped, remaining_budget, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size") * budget - zeroifnull(F.sum(when(is_capped, cap))),
            F.sum(when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            break
        words_per_weight = max(words_per_weight, remaining_budget / uncapped_weight)
        prev_n_capped = n_capped
    return sources.select(
        "source", "source_size", least(cap, weight * words_per_weight).alias("target")
    )


def _systematic_sample_count(expected_copies: Column, seed: int) -> Column:
    """Return the copy count for a document preceded by ``rank`` others sampled at the same rate."""
    # The integer part does not depend on the offset. Excluding it keeps the sum exact.
    fraction = expected_copies - floor(expected_copies)
    offset = pmod(xxhash64("source", lit(seed)), lit(_OFFSET_STEPS)) / _OFFSET_STEPS
    start = col("rank") * fraction + offset
    end = (col("rank") + 1) * fraction + offset
    return (floor(expected_copies) + (floor(end) > floor(start)).cast("int")).cast(
        "int"
    )
