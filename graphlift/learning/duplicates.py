"""Entity resolution: find likely duplicates, using declared ``owl:sameAs`` pairs as labels.

Each literal yields a few blocking keys: its normalized text and truncated variants of it. All
entities that share a key are compared, regardless of block size. A classifier then learns which
properties must match, and how closely.

Entities that share a key form a block. Within a block, those with the same properties and the same
higher-frequency keys form a profile group (``kind``). Comparisons run once per group, so a flag
shared by millions of entities produces only a few groups. The self-join of a block's groups is
split into a bounded number of tiles. Pairs are first only counted by match pattern (``traits``),
and are expanded to entity pairs once the accepted patterns are known.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_max,
    array_min,
    array_position,
    array_remove,
    arrays_overlap,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    element_at,
    explode,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_replace,
    sequence,
    sha2,
    shiftright,
    size,
    sort_array,
    stack,
    struct,
    to_json,
    transform,
    trim,
    unhex,
    when,
    xxhash64,
)

from graphlift.learning.features import classify
from graphlift.operators.frames import broadcast_if_small
from graphlift.operators.triples import has_iri_object, links
from graphlift.storage.scratch import ScratchTable, materialize
from graphlift.vocabulary import OWL_SAME_AS

PAIR = ["iri_a", "iri_b"]

# Target number of profile groups per slice. Each tile compares one slice with another.
SLICE_KINDS = 128
# Each group is replicated once per slice of its block. Past this limit the tiles grow instead,
# keeping the shuffle size linear in the number of groups. All pairs of groups are still compared.
MOST_SLICES = 8

# Truncated keys drop the last character, last word or first word, and must meet a minimum length.
_CUTS = (r" ?.\z", r" [^ ]++\z", r"\A[^ ]++ ")
_MIN_CUT_LENGTH = 8
# Match levels, indexed by how many of the two values equal their shared key without truncation.
_AGREEMENTS = ["alike", "extended", "equal"]
_SCORE_DIGITS = 5


def find_duplicate_candidates(
    triples: DataFrame,
    recall: float = 0.98,
    max_share: float = 0.25,
    slice_kinds: int = SLICE_KINDS,
) -> DataFrame:
    """Return undeclared pairs ``iri_a < iri_b`` that resemble declared ones, with a ``score``.

    The score threshold is lowered until it reaches the target ``recall`` on declared candidates,
    with the output capped at ``max_share`` times the number of subjects. If no candidate is
    declared, there are no positive labels and the result is empty. ``slice_kinds`` only affects
    how the work is partitioned.
    """
    profiles = materialize(_build_profiles(materialize(_blocking_keys(triples))))
    declared = links(triples, OWL_SAME_AS).select(_order_pair("s", "o")).distinct()
    table = ScratchTable()
    declared_counts = table.save(
        _count_declared_pairs(declared, profiles), declared=F.sum("declared")
    )
    if not table.metrics["declared"]:
        return declared.withColumn("score", lit(0.0)).limit(0)

    members = materialize(_get_block_members(profiles))
    groups = _slice_profile_groups(members, slice_kinds)
    pair_counts = materialize(
        _compared(groups)
        .groupBy("block", "traits", "without")
        .agg(F.sum("pairs").alias("pairs"))
    )
    scored = materialize(_score_match_patterns(pair_counts, declared_counts))
    max_candidates = triples.select("s").distinct().count() * max_share
    threshold = _find_score_threshold(
        scored, recall * table.metrics["declared"], max_candidates
    )

    accepted_patterns = scored.filter(col("score") >= threshold).select(
        "traits", "score"
    )
    candidate_groups = groups.join(
        pair_counts.join(accepted_patterns, "traits"), "block", "left_semi"
    )
    pairs = _expand_entity_pairs(
        _compared(candidate_groups).join(accepted_patterns, "traits"), members
    )
    return pairs.join(declared, PAIR, "left_anti")


def find_held_out_duplicates(
    triples: DataFrame, held_out: Callable[[Column], Column]
) -> DataFrame:
    """Remove declared pairs where either IRI matches ``held_out``, then find candidates."""
    has_held_out_entity = held_out(col("s")) | held_out(col("o"))
    is_held_out = (col("p") == OWL_SAME_AS) & has_iri_object() & has_held_out_entity
    return find_duplicate_candidates(triples.filter(~is_held_out))


def _order_pair(left_col: str, right_col: str) -> list[Column]:
    return [
        least(left_col, right_col).alias("iri_a"),
        greatest(left_col, right_col).alias("iri_b"),
    ]


def _blocking_keys(triples: DataFrame) -> DataFrame:
    """Return blocking keys per entity and property. ``whole`` is 1 if untruncated, else 0."""
    text = trim(regexp_replace(lower("o"), r"[^\p{L}\p{N}]++", " ")).alias("text")
    variants = array(
        "text", *(regexp_replace("text", pattern, "") for pattern in _CUTS)
    )
    is_full_value = col("key") == col("text")
    return (
        triples.filter(~has_iri_object())
        .select("s", "p", text)
        .withColumn("key", explode(variants))
        .filter(length("key") >= when(is_full_value, 1).otherwise(_MIN_CUT_LENGTH))
        .groupBy("s", "p", "key")
        .agg(F.max(is_full_value.cast("int")).alias("whole"))
    )


def _build_profiles(keys: DataFrame) -> DataFrame:
    """Build a ``profile`` for each entity ``s`` that shares a blocking key with another.

    A profile holds the entity's ``properties``, the ``blocks`` of its shared keys, and a parallel
    ``uses`` array with each key's property and ``whole`` flag. Block IDs increase with block size.
    """
    shared_keys = (
        keys.groupBy("p", "key")
        .count()
        .filter(col("count") > 1)
        .orderBy("count", "p", "key")
    )
    blocks = materialize(
        shared_keys.select("p", "key", monotonically_increasing_id().alias("block"))
    )
    key_usage = when(col("block").isNotNull(), struct("block", "p", "whole"))
    key_usages = transform("uses", lambda usage: usage.dropFields("block")).alias(
        "uses"
    )
    profile = struct("properties", col("uses.block").alias("blocks"), key_usages)
    return (
        keys.join(blocks, ["p", "key"], "left")
        .groupBy("s")
        .agg(
            sort_array(collect_set("p")).alias("properties"),
            sort_array(collect_list(key_usage)).alias("uses"),
        )
        .filter(col("s").isNotNull() & (size("uses") > 0))
        .select("s", profile.alias("profile"))
    )


def _count_declared_pairs(declared: DataFrame, profiles: DataFrame) -> DataFrame:
    """Count the ``declared`` pairs that share a blocking key, by match pattern."""
    left, right = (
        profiles.select("s", "profile").toDF(f"iri_{side}", side) for side in "ab"
    )
    return (
        declared.filter(col("iri_a") < col("iri_b"))
        .join(left, "iri_a")
        .join(right, "iri_b")
        .filter(arrays_overlap("a.blocks", "b.blocks"))
        .select(_compare_profiles(_shared_blocks()).alias("traits"))
        .groupBy("traits")
        .agg(F.count("*").alias("declared"))
    )


def _get_block_members(profiles: DataFrame) -> DataFrame:
    """Return one row per entity and ``block``.

    ``profile`` is trimmed to that block and later ones, and its hash is the group key ``kind``.
    """
    blocks = col("profile.blocks")
    exploded = profiles.select("*", posexplode(blocks).alias("at", "block"))
    suffixes = (
        F.slice(f"profile.{name}", col("at") + 1, size(blocks)).alias(name)
        for name in ("blocks", "uses")
    )
    profile = struct("profile.properties", *suffixes).alias("profile")
    members = exploded.select("s", "block", blocks.alias("blocks"), profile)
    return members.withColumn("kind", unhex(sha2(to_json("profile"), 256)))


def _slice_profile_groups(members: DataFrame, slice_kinds: int) -> DataFrame:
    """Count each group's members as ``copies`` and hash the group to a ``slice`` of its block."""
    member_count = F.count("*").alias("copies")
    groups = materialize(members.groupBy("block", "kind", "profile").agg(member_count))
    num_slices = least(ceil(F.count("*") / slice_kinds), lit(MOST_SLICES))
    large_blocks = (
        groups.groupBy("block").agg(num_slices.alias("slices")).filter("slices > 1")
    )
    with_slice_counts = groups.join(
        broadcast_if_small(large_blocks), "block", "left"
    ).fillna({"slices": 1})
    return with_slice_counts.withColumn("slice", pmod(xxhash64("kind"), col("slices")))


def _compared(kinds: DataFrame) -> DataFrame:
    """Return the match pattern and entity pair count for each pair of groups in a block.

    Each group is also compared with itself. If two groups also share a larger block, ``without``
    holds their match pattern in the next shared block, which excludes the current block's key.
    """
    tile_keys = ["block", "row", "column"]
    slice_id = col("slice")
    # Tiles are small but compute-heavy, so their partitions must not be coalesced by size.
    num_partitions = int(kinds.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def partition_by_tile(df: DataFrame, side: str) -> DataFrame:
        projected = df.select(*tile_keys, "profile", "kind", "copies")
        return projected.toDF(
            *tile_keys, side, f"kind_{side}", f"copies_{side}"
        ).repartition(num_partitions, *tile_keys)

    later_slices = sequence(slice_id, col("slices") - 1)
    earlier_slices = sequence(lit(0), slice_id)
    left = partition_by_tile(
        kinds.withColumn("row", slice_id).withColumn("column", explode(later_slices)),
        "a",
    )
    right = partition_by_tile(
        kinds.withColumn("column", slice_id).withColumn("row", explode(earlier_slices)),
        "b",
    )
    within_group_count = when(
        col("kind_a") == col("kind_b"), _count_pairs(col("copies_a"))
    )
    pair_count = within_group_count.otherwise(col("copies_a") * col("copies_b"))
    larger_blocks = array_remove(_shared_blocks(), col("block"))
    return (
        left.join(right.hint("merge"), tile_keys)
        .filter((col("row") < col("column")) | (col("kind_a") <= col("kind_b")))
        .filter(pair_count > 0)
        .select(
            "block",
            "kind_a",
            "kind_b",
            pair_count.alias("pairs"),
            _compare_profiles(_shared_blocks()).alias("traits"),
            when(size(larger_blocks) > 0, _compare_profiles(larger_blocks)).alias(
                "without"
            ),
        )
    )


def _expand_entity_pairs(chosen: DataFrame, members: DataFrame) -> DataFrame:
    """Expand group pairs to entity pairs, emitting each only from its smallest shared block."""
    entities = members.select("kind", struct("s", "blocks"))
    left, right = (entities.toDF(f"kind_{side}", side) for side in "ab")
    return (
        chosen.join(left, "kind_a")
        .join(right, "kind_b")
        .filter((col("kind_a") != col("kind_b")) | (col("a.s") < col("b.s")))
        .filter(array_min(_shared_blocks()) == col("block"))
        .select(*_order_pair("a.s", "b.s"), "score")
    )


def _count_pairs(count: Column) -> Column:
    return shiftright(count * (count - 1), 1)


def _shared_blocks() -> Column:
    return array_intersect("a.blocks", "b.blocks")


def _compare_profiles(shared: Column) -> Column:
    """Return the best match level for each property common to profiles ``a`` and ``b``.

    Match levels come from the ``shared`` blocks, which avoids comparing all pairs of values.
    """

    def get_key_usage(side: str, block: Column) -> Column:
        return element_at(
            f"{side}.uses", array_position(f"{side}.blocks", block).cast("int")
        )

    def compare_property(predicate: Column) -> Column:
        def count_full_values(block: Column) -> Column:
            left = get_key_usage("a", block)
            right = get_key_usage("b", block)
            return when(left["p"] == predicate, left["whole"] + right["whole"])

        max_full_values = array_max(transform(shared, count_full_values))
        match_level = get(lit(_AGREEMENTS), max_full_values)
        return concat_ws(" ", coalesce(match_level, lit("different")), predicate)

    return transform(array_intersect("a.properties", "b.properties"), compare_property)


def _score_match_patterns(pair_counts: DataFrame, known: DataFrame) -> DataFrame:
    """Return each match pattern's ``score`` and its ``declared`` and ``undeclared`` pair counts.

    A pair is counted in every block it shares. To avoid double counting, each block cancels the
    count from the next larger one. Only the smallest remains, whose pattern covers all shared keys.
    """
    signed_counts = stack(lit(2), "traits", "pairs", "without", -col("pairs"))
    deltas = pair_counts.select(signed_counts.alias("traits", "pairs")).dropna()
    totals = (
        deltas.groupBy("traits").agg(F.sum("pairs").alias("pairs")).filter("pairs > 0")
    )
    joined = totals.join(known, "traits", "left").fillna({"declared": 0})
    counts = materialize(
        joined.withColumn("undeclared", col("pairs") - col("declared"))
    )
    weighted_labels = stack(
        lit(2), lit("same"), "declared", lit("unknown"), "undeclared"
    )
    examples = counts.select(
        "traits", weighted_labels.alias("answer", "weight")
    ).filter("weight > 0")
    score = F.round(col("chances")["same"], _SCORE_DIGITS).alias("score")
    return classify(examples, counts, "weight").select(
        "traits", "declared", "undeclared", score
    )


def _find_score_threshold(
    scored: DataFrame, declared_needed: float, budget: float
) -> float:
    """Return the minimum score to accept. Score rounding bounds the collected histogram's size."""
    histogram = scored.groupBy("score").agg(F.sum("declared"), F.sum("undeclared"))
    threshold = math.inf
    for score, declared, undeclared in sorted(histogram.collect(), reverse=True):
        if declared_needed <= 0 or undeclared > budget:
            break
        threshold = score
        declared_needed = declared_needed - declared
        budget = budget - undeclared
    return threshold
