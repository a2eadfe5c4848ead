"""Language identification with hyperdimensional profiles.

Each letter maps to a random vector of +1 and -1. An n-gram vector binds its letter vectors by
rotating each by its position and multiplying them element-wise. A text profile bundles (sums) its
n-gram vectors, and a language prototype bundles the profiles of its training texts. Each text is
assigned the language whose prototype has the highest cosine similarity to its profile.

Letter vectors are derived from code points, so any script works and no alphabet is stored.
"""

from collections import defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, posexplode

from graphlift.llm import arrays

DIMENSIONS = 2048
UNDETERMINED = "und"
MIN_LEAD = 0.01

# Three 21-bit code points are packed into one 64-bit integer.
_GRAM_LETTERS, _LETTER_BITS = 3, 21
_LETTERS_AT_ONCE = 1 << 16
_GRAMS_AT_ONCE = 1 << 10
# Fixed-point scale: weights are rounded to integers so that sums are order-independent.
_WEIGHT_STEPS = 16
_PROFILE_LENGTH = 1 << 14
_IDENTIFIED = "struct<lang: string, score: double, lead: double>"


@dataclass(frozen=True)
class LanguageModel:
    """Sorted language labels and their unit-length prototype vectors."""

    languages: tuple[str, ...]
    prototypes: np.ndarray

    @property
    def chance_score(self) -> float:
        """Three standard deviations of the cosine similarity between unrelated profiles."""
        return 3 / self.prototypes.shape[1] ** 0.5

    def identify(self, text: Column | str) -> Column:
        """Return each full text's ``lang``, cosine ``score`` and ``lead`` over the runner-up.

        Score and lead range from 0 to 1. Ties resolve to the first language. The result is ``und``
        with score 0 if the text is null or has no letters, or if the model has no languages. Task
        memory is about 10x the size of the longest text.
        """
        return arrays.map_texts(self._identify_block, _IDENTIFIED, text)

    def _identify_block(self, texts: pa.Array) -> pa.Array:
        best_indices = np.full(len(texts), len(self.languages))
        top_two = np.zeros((len(texts), 2))
        if self.languages:
            profiles = _bundle(
                _extract_weighted_trigrams(texts), len(texts), self.prototypes.shape[1]
            )
            norms = np.linalg.norm(profiles, axis=1)
            is_nonzero = norms > 0
            similarities = (
                profiles[is_nonzero] @ self.prototypes.T / norms[is_nonzero, None]
            )
            best_indices[is_nonzero] = similarities.argmax(axis=1)
            top_two[is_nonzero] = np.sort(np.insert(similarities, 0, 0, axis=1))[:, -2:]
        labels = pa.array([*self.languages, UNDETERMINED]).take(best_indices)
        second_scores, best_scores = top_two.clip(0, 1).round(9).T
        return arrays.to_struct_array(
            lang=labels, score=best_scores, lead=best_scores - second_scores
        )


def fit_languages(docs: DataFrame, dimensions: int = DIMENSIONS) -> LanguageModel:
    """Fit one prototype per ``lang`` from the full ``text`` of its rows.

    Each row has equal weight, regardless of length or duplication. Rows with a null language or no
    letters are ignored. Each task emits one partial sum per language, which avoids hot keys.
    """
    if dimensions % 64:
        raise ValueError("dimensions must be a multiple of 64")
    labeled_docs = docs.filter(col("lang").isNotNull())
    partial_sums = labeled_docs.select(
        col("lang").cast("string"), arrays.to_valid_utf8("text")
    ).mapInArrow(
        partial(_sum_profiles, dimensions=dimensions),
        "lang string, profile array<bigint>",
    )
    totals = (
        partial_sums.select("lang", posexplode("profile"))
        .groupBy("lang", "pos")
        .sum("col")
    )
    totals = totals.toArrow().sort_by([("lang", "ascending"), ("pos", "ascending")])
    prototypes = totals["sum(col)"].to_numpy().reshape(-1, dimensions).astype(float)
    languages = tuple(totals["lang"].unique().to_pylist())
    return LanguageModel(
        languages, prototypes / np.linalg.norm(prototypes, axis=1, keepdims=True)
    )


def filter_known_languages(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float | None = None,
    min_lead: float = MIN_LEAD,
    wanted: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows whose ``text`` confidently matches a model language, preserving all columns.

    The score must exceed ``min_score`` (default: the chance score) and lead the runner-up by at
    least ``min_lead``, so ties and texts without letters are dropped. An empty model drops only
    texts without letters. If ``wanted`` is given, texts in any other language are also dropped.
    """
    if not model.languages and wanted is None:
        return docs.filter(col("text").rlike(r"\p{L}"))
    threshold = model.chance_score if min_score is None else min_score
    prediction = model.identify("text")
    is_allowed = prediction["lang"].isin(*wanted) if wanted is not None else lit(True)
    return docs.filter(
        (prediction["score"] > threshold)
        & (prediction["lead"] >= min_lead)
        & is_allowed
    )


class _NgramMatrix(NamedTuple):
    """Sparse COO matrix of n-gram weights, sorted by column. ``columns`` indexes into ``codes``."""

    codes: np.ndarray
    columns: np.ndarray
    rows: np.ndarray
    weights: np.ndarray


def _extract_weighted_trigrams(texts: pa.Array) -> _NgramMatrix:
    """Extract letter-centered trigrams with log-scaled counts, treating non-letters as spaces."""
    padded = [f" {text.lower()} " for text in texts.to_pylist()]
    joined = "".join(padded)
    offsets = arrays.sizes_to_offsets([len(text) for text in padded])
    chunk_counts = [
        _count_trigrams(joined[start : start + _LETTERS_AT_ONCE + 2], offsets - start)
        for start in range(0, len(joined), _LETTERS_AT_ONCE)
    ]
    codes, rows, counts = map(np.concatenate, zip(*chunk_counts))
    unique_codes, cells = _encode_cell_indices(codes, rows, len(texts))
    cells, inverse = np.unique(cells, return_inverse=True)
    weights = np.rint(_WEIGHT_STEPS * (1 + np.log(np.bincount(inverse, counts))))
    return _NgramMatrix(unique_codes, *np.divmod(cells, len(texts)), weights)


def _count_trigrams(
    chunk: str, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return codes, rows and counts for trigrams fully contained in a chunk of the joined texts."""
    code_points = np.frombuffer(chunk.encode("utf-32-le"), np.uint32)
    letter_lookup = np.zeros(code_points.max() + 1, np.int64)
    for code_point in np.flatnonzero(np.bincount(code_points)).tolist():
        letter_lookup[code_point] = code_point if chr(code_point).isalpha() else 0
    letters = letter_lookup[code_points]
    center_is_letter = letters[1:-1] > 0
    codes = (
        letters[:-2] << 2 * _LETTER_BITS | letters[1:-1] << _LETTER_BITS | letters[2:]
    )
    rows = arrays.offsets_to_row_indices(offsets.clip(0, len(code_points)))[1:-1]
    unique_codes, cells = _encode_cell_indices(
        codes[center_is_letter], rows[center_is_letter], len(offsets)
    )
    cells, counts = np.unique(cells, return_counts=True)
    return unique_codes[cells // len(offsets)], cells % len(offsets), counts


def _encode_cell_indices(
    codes: np.ndarray, rows: np.ndarray, n_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct codes and a flat index for each (code, row) pair."""
    encoded = pa.array(codes).dictionary_encode()
    columns = encoded.indices.to_numpy().astype(np.int64)
    return encoded.dictionary.to_numpy(), columns * n_rows + rows


def _bind(codes: np.ndarray, dimensions: int) -> np.ndarray:
    """Compute each n-gram's vector. A set bit encodes -1, so multiplication reduces to XOR."""
    packed_bits = np.zeros((len(codes), dimensions // 64), np.uint64)
    word_seeds = np.arange(1, dimensions // 64 + 1, dtype=np.uint64) << np.uint64(
        _LETTER_BITS
    )
    for position in range(_GRAM_LETTERS):
        letters = (codes >> position * _LETTER_BITS) % (1 << _LETTER_BITS)
        vectors = arrays.splitmix64(letters.astype(np.uint64)[:, None] | word_seeds)
        packed_bits ^= np.roll(vectors, position, axis=1)
    return (
        1 - 2 * np.unpackbits(packed_bits.view(np.uint8), axis=1).view(np.int8)
    ).astype(np.float32)


def _bundle(ngrams: _NgramMatrix, n_rows: int, dimensions: int) -> np.ndarray:
    """Compute the weighted sum of n-gram vectors for each row."""
    profiles = np.zeros((n_rows, dimensions))
    for start in range(0, len(ngrams.codes), _GRAMS_AT_ONCE):
        codes = ngrams.codes[start : start + _GRAMS_AT_ONCE]
        chunk = slice(*np.searchsorted(ngrams.columns, (start, start + len(codes))))
        cells = ngrams.rows[chunk] * len(codes) + ngrams.columns[chunk] - start
        weights = np.bincount(
            cells, ngrams.weights[chunk], n_rows * len(codes)
        ).reshape(n_rows, -1)
        # float32 is faster and sums integers exactly up to 2 ** 24.
        dtype = np.float32 if weights.sum(axis=1).max() < 1 << 24 else np.float64
        profiles += weights.astype(dtype) @ _bind(codes, dimensions)
    return profiles


def _sum_profiles(
    batches: Iterator[pa.RecordBatch], dimensions: int
) -> Iterator[pa.RecordBatch]:
    """Sum profiles per language. Bundling is linear, so weights are aggregated first."""
    sums = defaultdict(lambda: np.zeros(dimensions, np.int64))
    for batch in batches:
        for rows, texts in arrays.blocks(batch[1]):
            languages = batch[0][rows].dictionary_encode()
            ngrams = _extract_weighted_trigrams(texts)
            norms = np.sqrt(np.bincount(ngrams.rows, np.square(ngrams.weights)))
            by_language = ngrams._replace(
                rows=languages.indices.to_numpy().astype(np.int64)[ngrams.rows],
                weights=np.rint(_PROFILE_LENGTH * ngrams.weights / norms[ngrams.rows]),
            )
            profiles = _bundle(by_language, len(languages.dictionary), dimensions)
            for language, profile in zip(languages.dictionary.to_pylist(), profiles):
                sums[language] += profile.astype(np.int64)
    for language, profile in sums.items():
        if profile.any():
            yield pa.record_batch({"lang": [language], "profile": [profile]})
