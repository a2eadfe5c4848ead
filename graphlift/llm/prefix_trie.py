"""Build a prefix trie over conversation turns and compute the savings from prefix sharing.

Each node is keyed by a digest of its full prefix, so no text is shuffled. Each shard maps its
distinct digests to slots with a minimal perfect hash, scatters its counts into flat arrays, and
aggregates them bottom-up through an array of parent slots.

Nodes shared by many conversations form the trunk. To avoid skew, conversations are partitioned by
their first node outside the trunk: common prefixes and heavily duplicated conversations spread
across all shards, while every other subtree stays within one. Trunk node metrics are merged from
per-shard partial aggregates. Long conversations are split into segments that are hashed in
parallel, and into depth ranges (bands) that are partitioned independently.
"""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched, chain, groupby, islice, pairwise
from math import ceil
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    lit,
    max_by,
    min_by,
    octet_length,
    sha2,
    shiftright,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from graphlift.llm import arrays
from graphlift.llm.frames import join_null_safe, materialize_lookup_table, word_count
from graphlift.llm.perfect_hash import ABSENT, PerfectHash
from graphlift.llm.prefix_digests import DIGEST_BYTES, ROOT, DigestTransform
from graphlift.llm.turn_segments import (
    SEGMENT_KEY,
    SEGMENT_TURNS,
    split_long_conversations,
)
from graphlift.operators.frames import join_skewed, union_all
from graphlift.storage.scratch import ScratchTable, materialize

_BATCH_ROWS = 10_000
# IDs of conversations ending at the same node are concatenated in runs that span 2 ** 16 IDs.
_RUN_BITS = 16
_TOTAL_COLUMNS = ("n_leaves", "saved_tokens")

# One row per node on a conversation's path; ``level`` is its depth within the band. A boundary node
# appears twice: as the last node of one band, and as the root of the next, where it is counted.
_PATH_NODES_SCHEMA = pa.schema(
    dict.fromkeys(("conv_id", "band", "level", "words"), pa.int64())
    | {"node": pa.binary(), "parent": pa.binary(), "goes_on": pa.bool_()}
)
# Each segment's composed digest transform, and its start position in the trie.
_SEGMENT_TRANSFORMS_SCHEMA = pa.schema(
    dict.fromkeys((*SEGMENT_KEY, "length"), pa.int64())
    | {"factor": pa.binary(), "shift": pa.binary()}
)
_SEGMENT_STARTS_SCHEMA = pa.schema(
    dict.fromkeys((*SEGMENT_KEY, "before"), pa.int64())
    | {"start": pa.binary(), "is_last": pa.bool_()}
)
_PARTIAL_AGGREGATES_SCHEMA = """
    node binary, parent binary, band long, level long, conv_id long, parent_conv_id long,
    member long, n_convs long, n_children long, n_leaves long, saved_tokens long
"""


@dataclass(frozen=True)
class ShardingConfig:
    """Partitioning settings. These do not affect the results.

    Nodes shared by more than ``branch_convs`` conversations belong to the trunk. A shard holds
    about ``shard_rows`` turns, assigned in groups of at most ``branch_convs * (band_turns + 1)``.
    A task hashes at most about ``segment_turns`` turns of a single conversation.
    """

    branch_convs: int = 64
    band_turns: int = 1_024
    shard_rows: int = 500_000
    segment_turns: int = SEGMENT_TURNS


class PrefixTrie(NamedTuple):
    """A trie's ``nodes``, plus ``ends``, which maps each ``conv_id`` to its terminal ``node``.

    Each node row has its own digest (``node``), its ``parent`` digest, its ``depth``, the minimum
    ``conv_id`` of the node and of its parent, and the counts ``n_convs`` and ``n_children``. Two
    metrics cover the whole subtree: ``n_leaves``, and ``saved_tokens``, the number of words saved
    by processing each node's last turn once for all conversations that share it.
    """

    nodes: DataFrame
    ends: DataFrame

    def with_ends_digest(self) -> DataFrame:
        """Return the nodes with ``ends_sha256``, a hash of the conversation IDs ending at each.

        IDs are sorted ascending and comma-joined. Runs of IDs are concatenated in parallel, so the
        final task only has to stream them into the hash.
        """
        ids = array_join(sort_array(collect_list("conv_id")).cast("array<string>"), ",")
        run = shiftright("conv_id", _RUN_BITS).alias("run")
        runs = self.ends.groupBy("node", run).agg(ids.cast("binary").alias("ids"))
        sorted_runs = (
            runs.repartition("node").sortWithinPartitions("node", "run").drop("run")
        )
        digests = sorted_runs.mapInArrow(
            _digest_runs, "node binary, ends_sha256 string"
        )
        joined = self.nodes.join(digests, "node", "left")
        return joined.fillna({"ends_sha256": hashlib.sha256().hexdigest()})

    def contributions(self) -> DataFrame:
        """Return each ``conv_id``'s contribution to the trie, for deduplicating training turns.

        The last ``new_turns`` of its ``n_turns`` are not shared with any lower-ID conversation.
        ``status`` is ``continued`` if it is a proper prefix of another conversation, otherwise
        ``copy`` if it duplicates one with a lower ID, otherwise ``maximal``. The maximal
        conversations are enough to cover every node.
        """
        end_nodes = self.nodes.withColumnsRenamed(
            {"conv_id": "first_member", "depth": "n_turns"}
        )
        new_turn_counts = self.nodes.groupBy("conv_id").agg(
            count_if(col("depth") > 0).alias("new_turns")
        )
        status = (
            when(col("n_children") > 0, "continued")
            .when(col("conv_id") > col("first_member"), "copy")
            .otherwise("maximal")
        )
        with_status = join_skewed(self.ends, end_nodes, "node").withColumn(
            "status", status
        )
        with_counts = with_status.join(new_turn_counts, "conv_id", "left").fillna(
            {"new_turns": 0}
        )
        return with_counts.select("conv_id", "n_turns", "new_turns", "status")

    def longest_prefixes(
        self, turns: DataFrame, sharding: ShardingConfig = ShardingConfig()
    ) -> DataFrame:
        """Find the longest prefix match for each conversation in :func:`digest_turns` output.

        For each ``conv_id``, return the deepest matching ``node``, its ``depth``, and the prefix's
        word count as ``shared_words``. Conversations with no match, such as against an empty trie,
        map to the root. Rows with a null ``conv_id`` are ignored, and empty input returns no rows.
        """
        path_nodes = _build_path_nodes(turns, sharding).where(
            col("level") < sharding.band_turns
        )
        trie_nodes = self.nodes.where(col("depth") > 0).select("node", "depth")
        is_root = col("node") == lit(ROOT)
        query_nodes = materialize(path_nodes.select("conv_id", "node", "words"))
        matched = join_skewed(query_nodes.where(~is_root), trie_nodes, "node")
        roots = query_nodes.where(is_root).withColumn("depth", lit(0))
        return (
            matched.unionByName(roots)
            .groupBy("conv_id")
            .agg(
                max_by("node", "depth").alias("node"),
                F.max("depth").alias("depth"),
                F.sum("words").alias("shared_words"),
            )
        )


def digest_turns(turns: DataFrame) -> DataFrame:
    """Hash each turn, returning ``conv_id``, ``order``, ``digest`` and ``words``.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. The ``order`` key
    sorts by ``turn``, nulls first, and breaks ties by role and text, so only tied turns retain
    their text. A null role or text is treated as empty, and duplicate rows count as separate turns.
    Texts are hashed in the JVM without truncation.
    """
    role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    turn_key = ["conv_id", "turn"]
    duplicate_keys = materialize_lookup_table(
        turns.groupBy(turn_key).count().where(col("count") > 1)
    )
    tiebreaker = when(col("count").isNotNull(), struct("role", "text"))
    content = concat_ws(":", octet_length("role"), "role", "text")
    return join_null_safe(
        turns.select(*turn_key, role, text), duplicate_keys, turn_key
    ).select(
        "conv_id",
        struct("turn", tiebreaker.alias("tie")).alias("order"),
        unhex(sha2(content, 256)).alias("digest"),
        word_count("text").alias("words"),
    )


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    sharding: ShardingConfig = ShardingConfig(),
) -> PrefixTrie:
    """Build a prefix trie from the output of :func:`digest_turns`.

    ``conversations`` may supply additional ``conv_id`` values with no turns; these end at the root.
    Rows with a null ``conv_id`` are ignored. Empty input produces no nodes, not even a root. No
    task holds more than one shard or iterates over every turn of a long conversation.
    """
    if conversations is not None:
        turns = union_all([turns, conversations.select("conv_id").distinct()])
    table = ScratchTable()
    path_nodes = table.save(_build_path_nodes(turns, sharding), n=count("node"))
    shuffle_partitions = int(
        turns.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_shards = max(shuffle_partitions, ceil(table.metrics["n"] / sharding.shard_rows))
    sharded = _with_branch(path_nodes, sharding.branch_convs).repartition(
        n_shards, "branch"
    )
    partial_aggs = materialize(
        sharded.mapInArrow(
            partial(_aggregate_shard, sharding.band_turns), _PARTIAL_AGGREGATES_SCHEMA
        )
    )

    is_band_end = col("level") == sharding.band_turns
    depth = col("band") * sharding.band_turns + col("level")
    propagated_totals = _propagate_band_totals(
        partial_aggs, path_nodes.withColumn("is_foot", is_band_end)
    )
    nodes = (
        union_all([partial_aggs, propagated_totals])
        .groupBy("node")
        .agg(
            F.max(depth).alias("depth"),
            *(
                F.max(name).alias(name)
                for name in ("parent", "conv_id", "parent_conv_id")
            ),
            *(
                F.sum(name).alias(name)
                for name in ("n_convs", "n_children", *_TOTAL_COLUMNS)
            ),
        )
    )
    return PrefixTrie(
        nodes,
        path_nodes.where(~col("goes_on") & ~is_band_end).select("conv_id", "node"),
    )


def _build_path_nodes(turns: DataFrame, sharding: ShardingConfig) -> DataFrame:
    projected = turns.select(col("conv_id").cast("long"), "order", "digest", "words")
    unsegmented, segmented = split_long_conversations(
        projected.dropna(subset="conv_id"), sharding.segment_turns
    )
    root_start = {"segment": 0, "before": 0, "start": ROOT, "is_last": True}
    with_starts = unsegmented.withColumns(
        {name: lit(value) for name, value in root_start.items()}
    )
    if segmented is not None:
        with_starts = with_starts.unionByName(
            segmented.join(
                materialize_lookup_table(_compute_segment_starts(segmented)),
                SEGMENT_KEY,
            )
        )
    sorted_turns = _partition_by_segment(with_starts).select(
        *_SEGMENT_STARTS_SCHEMA.names, "digest", "words"
    )
    return sorted_turns.mapInArrow(
        partial(_walk_conversations, sharding.band_turns),
        from_arrow_schema(_PATH_NODES_SCHEMA),
    )


def _partition_by_segment(turns: DataFrame) -> DataFrame:
    return turns.repartition(*SEGMENT_KEY).sortWithinPartitions(*SEGMENT_KEY, "order")


def _compute_segment_starts(segmented: DataFrame) -> DataFrame:
    """Reduce each segment to a transform in parallel, then scan those in order for start nodes."""
    digests = _partition_by_segment(segmented).select(*SEGMENT_KEY, "digest")
    transforms = digests.mapInArrow(
        _summarize_segments, from_arrow_schema(_SEGMENT_TRANSFORMS_SCHEMA)
    )
    sorted_transforms = transforms.repartition("conv_id").sortWithinPartitions(
        *SEGMENT_KEY
    )
    return sorted_transforms.mapInArrow(
        _chain_segments, from_arrow_schema(_SEGMENT_STARTS_SCHEMA)
    )


def _with_branch(path_nodes: DataFrame, branch_convs: int) -> DataFrame:
    """Add trunk metadata and the ``branch`` partition key, a path's first non-trunk node per band."""
    trunk = (
        path_nodes.groupBy("node", "band")
        .agg(
            count("conv_id").alias("members"),
            F.min("conv_id").alias("trunk_conv_id"),
            bool_or("goes_on").alias("trunk_goes_on"),
        )
        .where(col("members") > branch_convs)
        .drop("members")
    )
    non_trunk_level = when(col("trunk_conv_id").isNull(), col("level"))
    branch_hash = min_by(xxhash64("node"), non_trunk_level).over(
        Window.partitionBy("conv_id", "band")
    )
    with_trunk = path_nodes.join(
        materialize_lookup_table(trunk), ["node", "band"], "left"
    )
    return with_trunk.withColumn(
        "branch", coalesce(branch_hash, xxhash64("conv_id", "band"))
    )


def _propagate_band_totals(partial_aggs: DataFrame, path_nodes: DataFrame) -> DataFrame:
    """Propagate subtree totals from deeper bands to their ancestor nodes.

    Each partial aggregate of a band root is propagated along the path of one of its conversations.
    """
    band = col("band")
    join_key = ["conv_id", "band"]
    band_roots = partial_aggs.where((col("level") == 0) & (band > 0))
    child_totals = band_roots.select(
        col("member").alias("conv_id"), (band - 1).alias("band"), *_TOTAL_COLUMNS
    )
    bottom_up_window = Window.partitionBy("conv_id").orderBy(band.desc())
    running_sums = {name: F.sum(name).over(bottom_up_window) for name in _TOTAL_COLUMNS}
    cumulative = (
        path_nodes.where("is_foot")
        .select(join_key)
        .join(child_totals, join_key, "left")
        .withColumns(running_sums)
    )
    ancestors = path_nodes.where(~col("is_foot")).join(
        materialize_lookup_table(cumulative.dropna()), join_key
    )
    return ancestors.select("node", *_TOTAL_COLUMNS)


def _batches_to_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*batch.to_pydict().values())


def _rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for chunk in batched(rows, _BATCH_ROWS):
        yield pa.record_batch(list(zip(*chunk)), schema)


def _summarize_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_transforms() -> Iterator[tuple]:
        for segment_key, turns in groupby(_batches_to_rows(batches), itemgetter(0, 1)):
            length, *coeffs = reduce(
                DigestTransform.then,
                (DigestTransform.of_turn(digest) for *_, digest in turns),
            )
            yield *segment_key, length, *(
                coeff.to_bytes(DIGEST_BYTES) for coeff in coeffs
            )

    return _rows_to_batches(iter_transforms(), _SEGMENT_TRANSFORMS_SCHEMA)


def _chain_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_starts() -> Iterator[tuple]:
        for conv_id, transforms in groupby(_batches_to_rows(batches), itemgetter(0)):
            prefix = DigestTransform()
            for (_, segment, length, *coeffs), next_segment in pairwise(
                chain(transforms, [None])
            ):
                yield conv_id, segment, prefix.length, prefix.extend(
                    ROOT
                ), next_segment is None
                prefix = prefix.then(
                    DigestTransform(length, *map(int.from_bytes, coeffs))
                )

    return _rows_to_batches(iter_starts(), _SEGMENT_STARTS_SCHEMA)


def _walk_conversations(
    band_turns: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def walk_segment(
        node: bytes, turns: Iterator[tuple]
    ) -> Iterator[tuple[int, bytes, bytes]]:
        yield 0, node, node
        for *_, digest, n_words in turns:
            if digest is not None:
                parent = node
                node = DigestTransform.of_turn(digest).extend(node)
                yield n_words, node, parent

    def iter_path_nodes() -> Iterator[tuple]:
        segments = groupby(
            _batches_to_rows(batches), itemgetter(slice(len(_SEGMENT_STARTS_SCHEMA)))
        )
        for (conv_id, _, start_depth, start_node, is_last), turns in segments:
            steps = enumerate(
                pairwise(chain(walk_segment(start_node, turns), [None])), start_depth
            )
            # Skip a later segment's start node, which the previous segment already emits.
            for depth, (step, next_step) in islice(steps, min(start_depth, 1), None):
                band, level = divmod(depth, band_turns)
                has_next = next_step is not None or not is_last
                if band and not level:
                    yield conv_id, band - 1, band_turns, *step, has_next
                yield conv_id, band, level, *step, has_next

    return _rows_to_batches(iter_path_nodes(), _PATH_NODES_SCHEMA)


def _digest_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_digests() -> Iterator[tuple[bytes, str]]:
        for node, runs in groupby(_batches_to_rows(batches), itemgetter(0)):
            digest = hashlib.sha256()
            for i, (_, ids) in enumerate(runs):
                digest.update(b"," + ids if i else ids)
            yield node, digest.hexdigest()

    return _rows_to_batches(
        iter_digests(), pa.schema({"node": pa.binary(), "ends_sha256": pa.string()})
    )


def _digests_to_keys(digests: pa.ChunkedArray, bands: np.ndarray) -> np.ndarray:
    """Convert digests to uint64 pairs, XORing in the band so boundary nodes get a key per band."""
    data, _ = arrays.to_utf8_buffer(digests.cast(pa.large_binary()).combine_chunks())
    return (
        np.frombuffer(data, np.uint64).reshape(-1, 2) ^ bands.astype(np.uint64)[:, None]
    )


def _aggregate_shard(
    band_turns: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute partial aggregates per node. ``member`` is its minimum ``conv_id`` in this shard."""
    if not (shard_batches := list(batches)):
        return
    path_nodes = pa.Table.from_batches(shard_batches)
    bands = path_nodes["band"].to_numpy()
    keys = _digests_to_keys(path_nodes["node"], bands)
    parent_keys = _digests_to_keys(path_nodes["parent"], bands)
    perfect_hash = PerfectHash(keys)
    slots = perfect_hash.slots(keys)
    n_nodes = len(perfect_hash)
    slot_to_row = np.empty(n_nodes, np.int64)
    slot_to_row[slots] = np.arange(len(slots))
    if (parent_keys[slot_to_row][slots] != parent_keys).any():
        raise ValueError("two different prefixes have the same digest")
    nodes = path_nodes.take(slot_to_row)
    levels = nodes["level"].to_numpy()
    is_band_root = levels == 0
    is_counted = levels < band_turns
    parents = np.where(
        is_band_root, ABSENT, perfect_hash.slots(parent_keys[slot_to_row])
    )

    local_min_ids = np.full(n_nodes, np.iinfo(np.int64).max)
    has_children = np.zeros(n_nodes, bool)
    np.minimum.at(local_min_ids, slots, path_nodes["conv_id"].to_numpy())
    has_children[slots[path_nodes["goes_on"].to_numpy()]] = True
    has_children |= nodes["trunk_goes_on"].fill_null(False).to_numpy()
    n_convs = np.bincount(slots, minlength=n_nodes)
    in_trunk = nodes["trunk_conv_id"].is_valid().to_numpy()
    global_min_ids = np.where(
        in_trunk, nodes["trunk_conv_id"].fill_null(0).to_numpy(), local_min_ids
    )
    # To avoid double counting, only the shard with a node's minimum conv_id adds per-node counts.
    is_owner = global_min_ids == local_min_ids

    n_leaves = (is_counted & is_owner & ~has_children).astype(np.int64)
    saved_tokens = is_counted * (n_convs - is_owner) * nodes["words"].to_numpy()
    by_level = np.split(
        np.argsort(levels), arrays.sizes_to_offsets(np.bincount(levels))[1:-1]
    )
    for children in reversed(by_level[1:]):
        for totals in (n_leaves, saved_tokens):
            np.add.at(totals, parents[children], totals[children])

    partial_aggs = {
        "node": nodes["node"],
        "parent": nodes["node"].take(pa.array(parents, mask=is_band_root)),
        "band": nodes["band"],
        "level": levels,
        "conv_id": global_min_ids,
        "parent_conv_id": pa.array(global_min_ids[parents], mask=is_band_root),
        "member": local_min_ids,
        "n_convs": is_counted * n_convs,
        "n_children": np.bincount(parents[is_owner & ~is_band_root], minlength=n_nodes),
        "n_leaves": n_leaves,
        "saved_tokens": saved_tokens,
    }
    yield from pa.table(partial_aggs).to_batches(_BATCH_ROWS)
