"""Compare the members of LSH band buckets within a task, without materializing all pairs.

Each bucket is split into slices of bounded size. A tile holds either one slice, whose rows have
``side`` 0 and are compared with each other, or two slices with sides -1 and 1, which are
cross-compared. Input is sorted by ``tile``, so a row's candidates are at small offsets from it.
Iterating over those offsets vectorizes the comparison across all tiles in a batch.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from graphlift.llm.odd_sketches import SketchConfig

# The sketch distance of a pair at the threshold exceeds this bound once in a million times.
_NUM_STD_DEVS = 5.0


def as_ratio(threshold: float) -> tuple[int, int]:
    """Convert a decimal threshold to ``(numerator, denominator)`` for exact comparisons."""
    return Fraction(threshold).limit_denominator(1_000_000).as_integer_ratio()


def rows_with_partners(
    batches: Iterator[pa.RecordBatch], sketching: SketchConfig
) -> Iterator[pa.RecordBatch]:
    """Yield rows whose sketch is close to that of a row from another component in the same tile."""
    for batch in _align_batches_to_tiles(batches):
        has_candidate = np.zeros(len(batch), bool)
        for left, right in _generate_candidate_pairs(
            batch, batch["component"].to_numpy(), sketching
        ):
            has_candidate[left] = has_candidate[right] = True
        yield batch.filter(has_candidate)


def spanning_links(
    batches: Iterator[pa.RecordBatch], sketching: SketchConfig
) -> Iterator[pa.RecordBatch]:
    """Yield edges between components, verified by exact Jaccard similarity on ``shingles``.

    Components are merged as edges are found, so there are fewer edges than rows.
    """
    numerator, denominator = as_ratio(sketching.threshold)
    for batch in _align_batches_to_tiles(batches):
        component = batch["component"].to_numpy().copy()
        edges = []
        shingles = batch["shingles"].to_numpy(zero_copy_only=False)
        for left, right in _generate_candidate_pairs(batch, component, sketching):
            for i, j in zip(left.tolist(), right.tolist()):
                if component[i] == component[j]:
                    continue
                overlap = _intersection_size(shingles[i], shingles[j])
                if denominator * overlap >= numerator * (
                    len(shingles[i]) + len(shingles[j]) - overlap
                ):
                    edges.append((component[i], component[j]))
                    component[component == component[j]] = component[i]
        endpoints = np.array(edges, np.int64).reshape(-1, 2)
        yield pa.record_batch(
            {"source": endpoints[:, 0].copy(), "target": endpoints[:, 1].copy()}
        )


def _intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    merged = np.concatenate((left, right))
    merged.sort(kind="stable")
    return np.count_nonzero(merged[1:] == merged[:-1])


def _align_batches_to_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch the rows so that no tile spans a batch boundary."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        tiles = combined["tile"].to_numpy()
        if last_tile_start := int(np.searchsorted(tiles, tiles[-1])):
            yield combined[:last_tile_start]
        pending = [combined[last_tile_start:]]
    yield from pending


def _generate_candidate_pairs(
    batch: pa.RecordBatch, component: np.ndarray, sketching: SketchConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of row index pairs that are not yet connected and may meet the threshold."""
    tile, side, band, size = (
        batch[name].to_numpy() for name in ("tile", "side", "band", "size")
    )
    sketch, tags = (
        batch[name].flatten().to_numpy().reshape(len(batch), -1)
        for name in ("sketch", "tags")
    )
    numerator, denominator = as_ratio(sketching.threshold)
    max_distance = sketching.distance(_NUM_STD_DEVS)
    remaining_in_tile = np.searchsorted(tile, tile, "right") - np.arange(len(batch))
    active = np.arange(len(batch))
    for offset in range(1, remaining_in_tile.max()):
        active = active[remaining_in_tile[active] > offset]
        left = active[
            (side[active] == -side[active + offset])
            & (component[active] != component[active + offset])
        ]
        size_a, size_b = size[left], size[left + offset]
        left = left[
            denominator * np.minimum(size_a, size_b)
            >= numerator * np.maximum(size_a, size_b)
        ]
        differing_bits = np.bitwise_count(
            (sketch[left] ^ sketch[left + offset]).view(np.uint64)
        )
        left = left[differing_bits.sum(axis=1) <= max_distance]
        # Deduplicate by emitting a pair only in its first shared band. Shingle buckets have no band.
        first_shared_band = (tags[left] == tags[left + offset]).argmax(axis=1)
        left = left[(first_shared_band == band[left]) | (band[left] < 0)]
        yield left, left + offset
