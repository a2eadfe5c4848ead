"""Detect near-duplicate documents with MinHash LSH and odd-sketch verification.

1. Documents with identical shingle sets collapse to one representative, so exact duplicates add no
   further cost.
2. Representatives that share a MinHash band are assigned to the same bucket.
3. Each representative is compared with the head (minimum ID) of its buckets, which connects even a
   very large group of near duplicates in linear time.
4. Bucket members still in different components are compared in tiles of bounded size, without
   skipping links or shuffling pairs. Skewed buckets are first pruned with an exact filter; see
   :mod:`graphlift.llm.crowds`.

Both comparison stages prefilter candidates with odd sketches, then recompute full shingle sets to
verify only those that pass. The corpus is scanned twice: once to compute sketches, and once to
fetch the text of documents that share a bucket.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_position,
    bit_count,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    signum,
    size,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zip_with,
)

from graphlift.concurrency import run_concurrently
from graphlift.llm import arrays, crowds, tiles
from graphlift.llm.frames import materialize_lookup_table
from graphlift.llm.odd_sketches import SketchConfig
from graphlift.operators.frames import join_skewed
from graphlift.operators.paths import connected_components
from graphlift.session import configure
from graphlift.storage.scratch import ScratchTable, materialize

SLICE_DOCS = 256

# A document takes one slot in a slice per this many shingles.
_PLACE_SHINGLES = 1024
# A bucket is skewed if it has more than this many slices outside its largest component.
_CROWD_SLICES = 2
_DESCRIPTION = "struct<n_shingles: bigint, digest: binary, bands: array<bigint>, sketch: array<bigint>>"


def near_duplicate_groups(
    docs: DataFrame,
    sketching: SketchConfig = SketchConfig(),
    slice_docs: int = SLICE_DOCS,
) -> DataFrame:
    """Group near-duplicate rows of integer ``doc_id`` and ``text``; other columns are ignored.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the minimum ID in the connected component)
    and ``kept`` (whether the row has that ID) for each row. Null text or text with no words matches
    nothing. Rows with a null ID also match nothing; they have no component and are kept. Rows that
    share an ID are treated as one document with the links of all its texts, and each is returned.
    Empty input yields empty output. A task needs memory of about 20 times its longest text's size.
    """
    configure(docs.sparkSession)
    texts = docs.select("doc_id", "text")
    signature_col = arrays.map_texts(sketching.describe, _DESCRIPTION, "text").alias(
        "description"
    )
    signatures = materialize(
        texts.select("doc_id", signature_col).select("doc_id", "description.*")
    )

    eligible = signatures.filter(col("doc_id").isNotNull() & (col("n_shingles") > 0))
    with_original = eligible.join(
        _min_id_per_duplicate_key(eligible, "digest", "original"), "digest", "left"
    )
    exact_duplicates = with_original.filter("doc_id != original").select(
        "doc_id", "original"
    )
    representatives = with_original.filter(
        col("doc_id") == coalesce("original", "doc_id")
    )
    representatives = representatives.select(
        "doc_id", col("n_shingles").alias("size"), "bands", "sketch"
    )

    members = _bucket_members(representatives)
    candidate_ids = materialize_lookup_table(members.select("doc_id").distinct())
    filter_jobs = (
        partial(_get_distinct_rows_by_id, rows, candidate_ids)
        for rows in (representatives, texts)
    )
    representatives, texts = run_concurrently(docs.sparkSession, *filter_jobs)
    initial_components = connected_components(
        _link_to_bucket_heads(members, representatives, texts, sketching).union(
            exact_duplicates
        )
    )
    labelled = _relabel(members.drop("head"), "doc_id", initial_components, "component")
    mixed_buckets = _rebalance_mixed_buckets(
        labelled, representatives, texts, sketching, slice_docs
    )
    merged_components = connected_components(
        _links_in_tiles(_assign_tiles(mixed_buckets, representatives), texts, sketching)
    )

    rows = _relabel(
        signatures.select("doc_id", "n_shingles"),
        "doc_id",
        initial_components,
        "component_id",
    )
    rows = _relabel(rows, "component_id", merged_components, "component_id")
    return rows.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def drop_near_duplicates(
    docs: DataFrame, sketching: SketchConfig = SketchConfig()
) -> DataFrame:
    """Return the rows marked ``kept`` by :func:`near_duplicate_groups`, preserving all columns.

    Rows that share an ID are deduplicated to the one whose JSON representation sorts first.
    """
    groups = near_duplicate_groups(docs, sketching).filter(col("doc_id").isNotNull())
    id_stats = groups.groupBy("doc_id").agg(
        F.min("kept").alias("kept"), count("kept").alias("n")
    )
    duplicate_ids = materialize_lookup_table(
        id_stats.filter(~col("kept") | (col("n") > 1))
    )
    unique_docs = docs.join(duplicate_ids, "doc_id", "left_anti")
    if duplicate_ids.filter("kept").isEmpty():
        return unique_docs.select(docs["*"])
    duplicate_rows = docs.join(duplicate_ids.filter("kept"), "doc_id", "left_semi")
    row = struct("*")
    deduplicated = duplicate_rows.groupBy("doc_id").agg(
        min_by(row, to_json(row)).alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*")).select(docs["*"])


def _min_id_per_duplicate_key(rows: DataFrame, key: str, name: str) -> DataFrame:
    """Return each key that has multiple distinct IDs, with its minimum ID in column ``name``."""
    id_ranges = rows.groupBy(key).agg(
        F.min("doc_id").alias(name), F.max("doc_id").alias("greatest")
    )
    return materialize_lookup_table(
        id_ranges.filter(col(name) < col("greatest")).drop("greatest")
    )


def _relabel(
    rows: DataFrame, id_col: str, components: DataFrame, label: str
) -> DataFrame:
    """Set ``label`` to the minimum ID of the component containing ``id_col``."""
    joined = rows.join(components.withColumnRenamed("node", id_col), id_col, "left")
    labelled = joined.select(*rows.columns, "least").withColumn(
        label, coalesce("least", id_col)
    )
    return labelled.drop("least")


def _bucket_members(representatives: DataFrame) -> DataFrame:
    """Return the members of each non-singleton bucket, with the bucket's minimum ID as ``head``."""
    entries = representatives.select("doc_id", explode("bands").alias("bucket"))
    return materialize(
        entries.join(_min_id_per_duplicate_key(entries, "bucket", "head"), "bucket")
    )


def _get_distinct_rows_by_id(rows: DataFrame, ids: DataFrame) -> DataFrame:
    return materialize(rows.join(ids, "doc_id", "left_semi").distinct())


def _compute_shingle_sets(
    texts: DataFrame, wanted: DataFrame, sketching: SketchConfig
) -> DataFrame:
    """Compute ``shingles`` for the documents whose ``doc_id`` is in ``wanted``."""

    def shingle_batch(batch: pa.Array) -> pa.Array:
        shingle_sets = sketching.shingle_sets(batch)
        return arrays.to_list_array(
            np.concatenate(shingle_sets),
            arrays.sizes_to_offsets([len(s) for s in shingle_sets]),
        )

    selected_texts = texts.join(wanted.distinct(), "doc_id", "left_semi")
    shingles = arrays.map_texts(shingle_batch, "array<bigint>", "text")
    return selected_texts.select("doc_id", shingles.alias("shingles"))


def _link_to_bucket_heads(
    members: DataFrame,
    representatives: DataFrame,
    texts: DataFrame,
    sketching: SketchConfig,
) -> DataFrame:
    """Link each representative to its lowest-ID head within the sketch distance, if verified."""
    pairs = members.filter("doc_id != head").select("doc_id", "head").distinct()
    sketches = representatives.select("doc_id", "sketch")
    joined = pairs.join(sketches, "doc_id").join(
        sketches.toDF("head", "head_sketch"), "head"
    )
    xor_bit_counts = zip_with(
        "sketch", "head_sketch", lambda a, b: bit_count(a.bitwiseXOR(b))
    )
    candidates = joined.filter(
        aggregate(xor_bit_counts, lit(0), lambda acc, x: acc + x)
        <= sketching.distance()
    )
    selected_pairs = materialize(
        candidates.groupBy("doc_id").agg(F.min("head").alias("head"))
    )

    endpoint_ids = selected_pairs.select(
        explode(array("doc_id", "head")).alias("doc_id")
    )
    shingle_sets = _compute_shingle_sets(texts, endpoint_ids, sketching)
    joined = selected_pairs.join(shingle_sets, "doc_id").join(
        shingle_sets.toDF("head", "head_shingles"), "head"
    )
    overlap = size(array_intersect("shingles", "head_shingles")).cast("long")
    total_size = size("shingles").cast("long") + size("head_shingles")
    numerator, denominator = tiles.as_ratio(sketching.threshold)
    verified = joined.filter(
        (denominator + numerator) * overlap >= numerator * total_size
    )
    return verified.select(col("doc_id").alias("source"), col("head").alias("target"))


def _rebalance_mixed_buckets(
    members: DataFrame,
    representatives: DataFrame,
    texts: DataFrame,
    sketching: SketchConfig,
    slice_docs: int,
) -> DataFrame:
    """Return the result of :func:`_find_mixed_buckets` with skewed buckets split and pruned."""
    table = ScratchTable()
    is_skewed = col("outer_slices") > _CROWD_SLICES
    active_members = members.withColumn("passive", lit(False))
    mixed_buckets = table.save(
        _find_mixed_buckets(active_members, representatives, slice_docs),
        crowd=count_if(is_skewed),
    )
    if not table.metrics["crowd"]:
        return mixed_buckets
    skewed_members = mixed_buckets.filter(is_skewed).select(members.columns)
    docs = skewed_members.drop("bucket").distinct()
    shingle_sets = _compute_shingle_sets(texts, docs.select("doc_id"), sketching).join(
        docs, "doc_id"
    )
    rebalanced = materialize(
        crowds.split_skewed_buckets(
            skewed_members, shingle_sets, sketching.threshold, slice_docs
        )
    )
    return mixed_buckets.filter(~is_skewed).unionByName(
        _find_mixed_buckets(rebalanced, representatives, slice_docs)
    )


def _find_mixed_buckets(
    members: DataFrame, representatives: DataFrame, slice_docs: int
) -> DataFrame:
    """Return the members and slice counts of buckets that contain multiple groups.

    A group is either one component or all passive members. The largest group is the bucket's core.
    """
    group_key = when(~col("passive"), col("component"))
    n_slots = F.sum(ceil(col("size") / _PLACE_SHINGLES)).alias("places")
    buckets = (
        members.join(representatives.select("doc_id", "size"), "doc_id")
        .groupBy("bucket", group_key.alias("party"))
        .agg(n_slots)
        .groupBy("bucket")
        .agg(
            F.max(struct("places", "party")).alias("core"),
            F.sum("places").alias("places"),
        )
        .select(
            "bucket",
            col("core.party").alias("core"),
            ceil(col("core.places") / slice_docs).alias("core_slices"),
            ceil((col("places") - col("core.places")) / slice_docs).alias(
                "outer_slices"
            ),
        )
        .filter("outer_slices > 0")
    )
    mixed_buckets = join_skewed(members, buckets, "bucket")
    return mixed_buckets.withColumn("in_core", group_key.eqNullSafe(col("core"))).drop(
        "core", "passive"
    )


def _assign_tiles(mixed_buckets: DataFrame, representatives: DataFrame) -> DataFrame:
    """Assign the members of mixed buckets to comparison tiles.

    Core slices are numbered last and do not need to be compared with each other.
    """
    in_core = col("in_core")
    n_outer = col("outer_slices")
    doc_hash = xxhash64("doc_id")
    slice_id = when(in_core, n_outer + pmod(doc_hash, "core_slices")).otherwise(
        pmod(doc_hash, n_outer)
    )
    n_tiles = when(in_core, n_outer).otherwise(n_outer + col("core_slices"))
    mixed_buckets = mixed_buckets.join(representatives, "doc_id")
    replicated = mixed_buckets.withColumn(
        "other", explode(sequence(lit(0), n_tiles - 1))
    )
    return replicated.select(
        xxhash64("bucket", least(slice_id, "other"), greatest(slice_id, "other")).alias(
            "tile"
        ),
        signum(slice_id - col("other")).cast("int").alias("side"),
        (array_position("bands", col("bucket")) - 1).alias("band"),
        transform("bands", lambda band: F.hash(band)).alias("tags"),
        col("component").cast("long"),
        "doc_id",
        "size",
        "sketch",
    )


def _links_in_tiles(
    tiled: DataFrame, texts: DataFrame, sketching: SketchConfig
) -> DataFrame:
    def map_tiles(rows: DataFrame, func, schema) -> DataFrame:
        sorted_rows = rows.repartition("tile").sortWithinPartitions("tile")
        return sorted_rows.mapInArrow(partial(func, sketching=sketching), schema)

    candidates = materialize(map_tiles(tiled, tiles.rows_with_partners, tiled.schema))
    with_shingles = candidates.join(
        _compute_shingle_sets(texts, candidates.select("doc_id"), sketching), "doc_id"
    )
    return map_tiles(
        with_shingles, tiles.spanning_links, "source bigint, target bigint"
    )
