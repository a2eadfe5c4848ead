"""Hard negative mining for contrastive training: rows of another label that score near a positive.

Anchors are hash-partitioned by id into blocks, and all rows into shards, so frequent labels and
duplicate vectors cause no skew. Each task processes one block and one shard. The first pass finds
the positives, which determine each anchor's score windows. The second traverses the block's
spanning tree and scores only the rows whose bounds overlap a window. Vectors are never broadcast or
collected.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from graphlift.llm.anchor_tree import (
    AnchorTree,
    cast_to_exact_dtype,
    rescore,
    build_spanning_tree,
)
from graphlift.operators.frames import union_all
from graphlift.storage.scratch import ScratchTable, materialize

_POSITIVES_SCHEMA = "anchor_id long, positive_id long, positive_score long"
_NEGATIVES_SCHEMA = f"{_POSITIVES_SCHEMA}, negative_id long, negative_score long"
_TREE_SCHEMA = "visit long, parent long, distance double"
# Inner products of vectors below this squared norm cannot overflow int64.
_MAX_SQUARED_NORM = 9e18
_ANCHORS_PER_PRODUCT = 64


@dataclass(frozen=True)
class MiningConfig:
    """Mining settings, including the ``positives`` per anchor and ``negatives`` per positive.

    A negative scores between ``low_percent`` and ``high_percent`` of its positive, inclusive. A
    task holds about ``block_anchors + shard_rows`` vectors; neither setting affects the result.
    """

    positives: int = 5
    negatives: int = 10
    low_percent: int = 30
    high_percent: int = 90
    block_anchors: int = 4_096
    shard_rows: int = 16_384

    def __post_init__(self) -> None:
        if not 0 <= self.low_percent <= self.high_percent <= 100:
            raise ValueError("the window must lie between 0 and 100 percent")
        if min(self.positives, self.negatives, self.block_anchors, self.shard_rows) < 1:
            raise ValueError("counts and sizes must be positive")

    def window(self, positive_score: int) -> tuple[int, int]:
        """Return the inclusive score range for negatives, empty if ``positive_score`` is below 0."""
        min_score = -(-self.low_percent * positive_score // 100)
        return min_score, self.high_percent * positive_score // 100


def quantize(embedding: Column | str, scale: int = 256) -> Column:
    """Quantize each component ``x`` to ``floor(scale * x)``; null if any is null or non-finite."""
    doubles = transform(embedding, lambda x: x.cast("double"))
    is_finite = forall(doubles, lambda x: F.abs(x) < float("inf"))
    return when(is_finite, transform(doubles, lambda x: floor(x * scale)))


def mine_hard_negatives(
    df: DataFrame, is_anchor: Column, mining: MiningConfig = MiningConfig()
) -> DataFrame:
    """Mine exact triplets from rows with ``vec_id``, ``label`` and an integer ``vector``.

    A row's score is its inner product with the anchor. Rows are ranked by descending score, then
    ascending id. An anchor's positives are the top other rows with its label, and a positive's
    negatives are the top rows with other labels within its score window. The result has
    ``anchor_id``, ``positive_id``, the negative's one-based ``rank``, ``negative_id`` and both
    scores.

    A row is dropped if its id, label, vector or any component is null, or if its scores could
    overflow int64. Rows are deduplicated by id, keeping the greatest label and vector. Short or
    empty vectors are zero-padded. Other columns are ignored. Without anchors, the result is empty.
    """
    table = ScratchTable()
    valid_df = table.save(
        _get_valid_vectors(df, is_anchor),
        n=F.count("vec_id"),
        anchors=count_if("anchor"),
    )
    n_blocks = max(1, ceil(table.metrics["anchors"] / mining.block_anchors))
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    grid = _TileGrid(
        n_blocks,
        max(ceil(table.metrics["n"] / mining.shard_rows), ceil(parallelism / n_blocks)),
    )
    candidates = valid_df.drop("anchor")
    anchors = (
        valid_df.filter("anchor").drop("anchor").withColumn("block", _dealt(n_blocks))
    )

    matches = grid.run(
        anchors, candidates, partial(_find_positives, mining), _POSITIVES_SCHEMA
    )
    positives = (
        _top_k_per_group(matches, ["anchor_id"], "positive", mining.positives)
        .groupBy(col("anchor_id").alias("vec_id"))
        .agg(collect_list(array("positive_id", "positive_score")).alias("positives"))
    )
    with_positives = anchors.join(positives, "vec_id")
    tree_schema = StructType(
        [*with_positives.schema, *StructType.fromDDL(_TREE_SCHEMA)]
    )
    trees = materialize(
        with_positives.groupBy("block").applyInArrow(_build_anchor_tree, tree_schema)
    )
    matches = grid.run(
        trees, candidates, partial(_find_negatives, mining), _NEGATIVES_SCHEMA
    )
    return _top_k_per_group(
        matches, ["anchor_id", "positive_id"], "negative", mining.negatives
    ).select(
        "anchor_id",
        "positive_id",
        "rank",
        "negative_id",
        "positive_score",
        "negative_score",
    )


def _get_valid_vectors(df: DataFrame, is_anchor: Column) -> DataFrame:
    typed_df = df.select(
        col("vec_id").cast("long"),
        col("label").cast("string"),
        col("vector").cast("array<long>"),
        is_anchor.eqNullSafe(True).alias("anchor"),
    )
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    valid_df = typed_df.dropna(subset=["vec_id", "label"]).filter(
        squared_norm < _MAX_SQUARED_NORM
    )
    max_row = F.max(struct("label", "vector", "anchor")).alias("row")
    return valid_df.groupBy("vec_id").agg(max_row).select("vec_id", "row.*")


def _dealt(n_partitions: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(n_partitions)).cast("int")


def _top_k_per_group(
    df: DataFrame, group_cols: list[str], prefix: str, k: int
) -> DataFrame:
    """Return the top ``k`` rows per group. Spark also applies this limit before the shuffle."""
    window_spec = Window.partitionBy(*group_cols).orderBy(
        desc(f"{prefix}_score"), f"{prefix}_id"
    )
    return df.withColumn("rank", row_number().over(window_spec)).filter(
        col("rank") <= k
    )


class _VectorBlock(NamedTuple):
    """The anchors or candidates of a tile. Both sides use the same integer label encoding."""

    rows: pa.Table
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray


_SearchFunction = Callable[[_VectorBlock, _VectorBlock], Iterator[tuple[int, ...]]]


class _TileGrid(NamedTuple):
    """The Cartesian product of anchor blocks and candidate shards, with one task per tile."""

    blocks: int
    shards: int

    def run(
        self,
        anchors: DataFrame,
        candidates: DataFrame,
        search: _SearchFunction,
        schema: str,
    ) -> DataFrame:
        def explode_range(count: int) -> Column:
            return explode(sequence(lit(0), lit(count - 1)))

        sharded = candidates.withColumns(
            {"shard": _dealt(self.shards), "anchor": lit(False)}
        )
        replicated = union_all(
            [
                anchors.withColumn("anchor", lit(True)).withColumn(
                    "shard", explode_range(self.shards)
                ),
                sharded.withColumn("block", explode_range(self.blocks)),
            ]
        )
        tile_id = col("block") * self.shards + col("shard")
        tiles = replicated.repartitionById(self.blocks * self.shards, tile_id)
        names = [field.split()[0] for field in schema.split(",")]
        return tiles.mapInArrow(partial(_search_tile, search, names), schema)


def _search_tile(
    search: _SearchFunction, names: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if not (input_batches := list(batches)):
        return
    tile = pa.Table.from_batches(input_batches)
    labels = pc.unique(tile["label"])
    width = _max_vector_length(tile["vector"])
    sort_keys = [
        (name, "ascending") for name in ("visit", "vec_id") if name in tile.schema.names
    ]

    def build_vector_block(mask: pa.ChunkedArray) -> _VectorBlock:
        rows = tile.filter(mask).sort_by(sort_keys)
        label_codes = pc.index_in(rows["label"], labels).to_numpy()
        return _VectorBlock(
            rows,
            rows["vec_id"].to_numpy(),
            label_codes,
            _to_matrix(rows["vector"], width),
        )

    anchors = build_vector_block(tile["anchor"])
    candidates = build_vector_block(pc.invert(tile["anchor"]))
    if len(anchors.ids) and len(candidates.ids):
        matches = np.fromiter(
            search(anchors, candidates), np.dtype((np.int64, len(names)))
        )
        yield pa.record_batch(list(np.ascontiguousarray(matches.T)), names)


def _max_vector_length(vectors: pa.ChunkedArray) -> int:
    return pc.max(pc.list_value_length(vectors)).as_py()


def _to_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width), np.int64)
    has_value = np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]
    matrix[has_value] = pc.list_flatten(vectors).to_numpy()
    return matrix


def _top_k(ids: np.ndarray, scores: np.ndarray, k: int) -> Iterator[tuple[int, int]]:
    """Return the ``k`` highest-scoring (id, score) pairs. ``ids`` must be in ascending order."""
    if len(scores) > k:
        meets_cutoff = scores >= np.partition(scores, -k)[-k]
        ids = ids[meets_cutoff]
        scores = scores[meets_cutoff]
    top_idx = np.argsort(-scores, kind="stable")[:k]
    return zip(ids[top_idx].tolist(), scores[top_idx].astype(np.int64).tolist())


def _find_positives(
    mining: MiningConfig, anchors: _VectorBlock, candidates: _VectorBlock
) -> Iterator[tuple[int, ...]]:
    anchor_vectors, candidate_vectors = cast_to_exact_dtype(
        anchors.vectors, candidates.vectors
    )
    for label in np.unique(anchors.labels):
        anchor_idx = np.flatnonzero(anchors.labels == label)
        has_label = candidates.labels == label
        ids = candidates.ids[has_label]
        vectors = candidate_vectors[has_label].T
        for batch_idx in np.array_split(
            anchor_idx, ceil(len(anchor_idx) / _ANCHORS_PER_PRODUCT)
        ):
            for anchor_id, scores in zip(
                anchors.ids[batch_idx], anchor_vectors[batch_idx] @ vectors
            ):
                is_not_self = ids != anchor_id
                for positive in _top_k(
                    ids[is_not_self], scores[is_not_self], mining.positives
                ):
                    yield anchor_id, *positive


def _build_anchor_tree(block: pa.Table) -> pa.Table:
    order, tree = build_spanning_tree(
        _to_matrix(block["vector"], _max_vector_length(block["vector"]))
    )
    tree_cols = {
        "visit": np.arange(len(order)),
        "parent": tree.parents,
        "distance": tree.distances,
    }
    tree_table = block.take(order)
    for name, values in tree_cols.items():
        tree_table = tree_table.append_column(name, pa.array(values))
    return tree_table


def _find_negatives(
    mining: MiningConfig, anchors: _VectorBlock, candidates: _VectorBlock
) -> Iterator[tuple[int, ...]]:
    positives = anchors.rows["positives"].to_pylist()
    windows = [
        np.array([mining.window(score) for _, score in pairs]) for pairs in positives
    ]
    nonempty_windows = [bounds[bounds[:, 0] <= bounds[:, 1]] for bounds in windows]
    tree = AnchorTree(
        anchors.rows["parent"].to_numpy(), anchors.rows["distance"].to_numpy()
    )
    rescored = rescore(tree, anchors.vectors, nonempty_windows, candidates.vectors)
    for anchor_idx, (candidate_idx, scores) in enumerate(rescored):
        has_other_label = candidates.labels[candidate_idx] != anchors.labels[anchor_idx]
        for positive, (min_score, max_score) in zip(
            positives[anchor_idx], windows[anchor_idx]
        ):
            eligible_idx = np.flatnonzero(
                has_other_label & (min_score <= scores) & (scores <= max_score)
            )
            for negative in _top_k(
                candidates.ids[candidate_idx[eligible_idx]],
                scores[eligible_idx],
                mining.negatives,
            ):
                yield anchors.ids[anchor_idx], *positive, *negative
