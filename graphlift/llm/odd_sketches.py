"""Compute shingle sets, MinHash samples, LSH bands and odd sketches.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) hashes each MinHash sample to one bit of a bitmap
and flips it. Shared samples cancel out in the XOR of two sketches, so its population count depends
only on the samples that differ. Similar sets differ in few samples, so the estimate is about as
precise as one from the full MinHash signatures, which take sixteen times the space.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from graphlift.llm import arrays

_SHINGLE_BATCH_SIZE = 512


@dataclass(frozen=True)
class SketchConfig:
    """Sketch settings. Two texts match if their Jaccard similarity is at least ``threshold``.

    Each text is a set of shingles of ``shingle_words`` consecutive words; a shorter text forms a
    single shingle. Words are split on ASCII whitespace, and A-Z are lowercased. Bands are as
    selective as possible while keeping the false negative rate for a pair at the threshold at or
    below ``miss_rate``. ``bits`` must be a multiple of 64.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    samples: int = 256
    bits: int = 512
    miss_rate: float = 1e-5

    @property
    def band_samples(self) -> int:
        """The number of samples in each band."""
        sizes = range(1, self.samples + 1)
        miss_rates = {
            size: (1 - self.threshold**size) ** (self.samples // size) for size in sizes
        }
        return max(
            (size for size in sizes if miss_rates[size] <= self.miss_rate), default=1
        )

    def distance(self, deviations: float = 0.0) -> int:
        """Return the mean Hamming distance at the threshold plus the given standard deviations."""
        n_differing = 2 * self.samples * (1 - self.threshold)
        parity_bias = math.exp(-2 * n_differing / self.bits)
        sampling_variance = 2 * n_differing * self.threshold * parity_bias**2
        collision_variance = (
            self.bits * (1 - parity_bias**2) / 4 - n_differing * parity_bias**2
        )
        mean = self.bits * (1 - parity_bias) / 2
        return math.ceil(
            mean + deviations * math.sqrt(sampling_variance + collision_variance)
        )

    def similarity(self, distance: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from the Hamming distance between sketches."""
        parity_bias = np.clip(1 - 2 * distance / self.bits, 1e-9, None)
        return np.clip(1 + self.bits / (4 * self.samples) * np.log(parity_bias), 0, 1)

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted 64-bit hashes of each text's distinct shingles."""
        words = arrays.split_words(texts)
        # Zero-pad each text so shingles never span two texts and a short text still yields one.
        padding = np.repeat(words.bounds[1:], self.shingle_words - 1)
        hashes = np.insert(arrays.hash_strings(words.vocabulary)[words.ids], padding, 0)
        shingles = hashes
        for offset in range(1, self.shingle_words):
            shingles = arrays.splitmix64(shingles[:-1]) + hashes[offset:]
        shingles, n_words = arrays.splitmix64(shingles).view(np.int64), np.diff(
            words.bounds
        )
        starts = words.bounds[:-1] + np.arange(len(texts)) * (self.shingle_words - 1)
        stops = starts + np.maximum(n_words > 0, n_words - self.shingle_words + 1)
        return [_distinct(shingles[start:stop]) for start, stop in zip(starts, stops)]

    def describe(self, texts: pa.Array) -> pa.Array:
        """Compute each text's ``n_shingles``, shingle set ``digest``, ``bands`` and ``sketch``."""
        shingle_sets = self.shingle_sets(texts)
        sample_indices = np.arange(self.samples, dtype=np.uint64)
        samples = arrays.splitmix64(
            self._min_hashes(shingle_sets) | sample_indices << np.uint64(32)
        )

        band_size = self.band_samples
        banded = samples[:, : self.samples // band_size * band_size].reshape(
            len(shingle_sets), -1, band_size
        )
        bit_indices = np.arange(len(shingle_sets))[:, None] * self.bits + (
            samples % self.bits
        ).view(np.int64)
        parity = (
            np.bincount(bit_indices.ravel(), minlength=len(shingle_sets) * self.bits)
            % 2
        )
        return arrays.to_struct_array(
            n_shingles=[len(shingles) for shingles in shingle_sets],
            digest=[xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
            bands=arrays.matrix_to_list_array(banded.sum(axis=2).view(np.int64)),
            sketch=arrays.matrix_to_list_array(
                np.packbits(parity).view(np.int64).reshape(len(shingle_sets), -1)
            ),
        )

    def _min_hashes(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute MinHash signatures. Odd multipliers suffice to permute the well-mixed hashes."""
        multipliers = arrays.splitmix64(np.arange(1, self.samples + 1, dtype=np.uint64))
        multipliers = multipliers.astype(np.uint32) | 1
        signatures = np.full(
            (len(shingle_sets), self.samples), np.iinfo(np.uint32).max, np.uint32
        )
        for signature, shingles in zip(signatures, shingle_sets):
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                batch = (
                    shingles[start : start + _SHINGLE_BATCH_SIZE].astype(np.uint32) | 1
                )
                np.minimum(
                    signature, (batch[:, None] * multipliers).min(axis=0), out=signature
                )
        return signatures


def _distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return np.concatenate(
        (sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]])
    )
