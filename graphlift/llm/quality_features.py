"""Surface and hashed word features for quality scoring, for any language with word delimiters."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from graphlift.llm import arrays

# Character classes whose relative frequencies are used as features.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    "\n",
    ".",
    ",;:",
    "!?",
    "|",
    "#$%&*@^~",
    "()[]{}<>",
    "\"'`",
    "+-/=\\_",
)
_BYTE_CLASS_MATRIX = np.array(
    [
        [chr(code) in char_class for char_class in _CHARACTER_CLASSES]
        for code in range(256)
    ],
    float,
)
# Upper bounds of the word length bins, in bytes.
_WORD_LENGTHS = np.array([3, 5, 12, 24])

N_SURFACE = len(_CHARACTER_CLASSES) + len(_WORD_LENGTHS) + 7
WORD_BUCKETS, OPENING_BUCKETS = 256, 64
N_FEATURES = N_SURFACE + WORD_BUCKETS + OPENING_BUCKETS


def text_features(texts: pa.Array) -> np.ndarray:
    """Return one row per text: ``N_SURFACE`` surface features, hashed words and hashed prefixes.

    A word's two-character prefix still carries signal when the word itself is rare.
    """
    words = arrays.split_words(texts)
    prefixes = pc.utf8_slice_codeunits(words.vocabulary, 0, 2).dictionary_encode()
    prefix_hashes = arrays.hash_strings(prefixes.dictionary)[
        prefixes.indices.to_numpy()
    ]
    feature_groups = (
        _surface_features(texts, words),
        _hashed_word_features(
            words, arrays.hash_strings(words.vocabulary), WORD_BUCKETS
        ),
        _hashed_word_features(words, prefix_hashes, OPENING_BUCKETS),
    )
    return np.hstack(feature_groups, dtype=np.float32)


def has_words(features: np.ndarray) -> np.ndarray:
    """Return a mask of rows with words. The last surface feature is 1 only when there are none."""
    return features[:, N_SURFACE - 1] < 1


def _hashed_word_features(
    words: arrays.TokenizedBlock, hashes: np.ndarray, n_buckets: int
) -> np.ndarray:
    """Return the square root of each bucket's relative frequency, so row L2 norms are at most 1."""
    n_words = np.diff(words.bounds)
    row_indices = arrays.offsets_to_row_indices(words.bounds)
    flat_indices = (
        row_indices * n_buckets + (hashes % n_buckets).astype(np.int64)[words.ids]
    )
    counts = np.bincount(flat_indices, minlength=len(n_words) * n_buckets)
    return np.sqrt(counts.reshape(-1, n_buckets) / (n_words[:, None] + 1))


def _surface_features(texts: pa.Array, words: arrays.TokenizedBlock) -> np.ndarray:
    """Compute character class, word length, repetition and text length features."""
    data, offsets = arrays.to_utf8_buffer(texts)
    byte_arrays = np.split(np.frombuffer(data, np.uint8), offsets[1:-1])
    byte_counts = np.array(
        [np.bincount(text_bytes, minlength=256) for text_bytes in byte_arrays]
    )
    char_ratios = byte_counts @ _BYTE_CLASS_MATRIX / (np.diff(offsets)[:, None] + 1)

    n_words = np.diff(words.bounds)
    row_indices = arrays.offsets_to_row_indices(words.bounds)
    length_bins = np.searchsorted(
        _WORD_LENGTHS, pc.binary_length(words.vocabulary).to_numpy()
    )
    n_bins = len(_WORD_LENGTHS) + 1
    length_counts = np.bincount(
        row_indices * n_bins + length_bins[words.ids], minlength=len(texts) * n_bins
    )

    row_word_keys, term_counts = np.unique(
        row_indices << 32 | words.ids, return_counts=True
    )
    max_repeats = np.zeros(len(texts), np.int64)
    np.maximum.at(max_repeats, row_word_keys >> 32, term_counts - 1)
    n_repeats = n_words - np.bincount(row_word_keys >> 32, minlength=len(texts))
    is_adjacent_repeat = (np.diff(words.ids) == 0) & (np.diff(row_indices) == 0)
    n_adjacent_repeats = np.bincount(
        row_indices[1:][is_adjacent_repeat], minlength=len(texts)
    )

    counts = np.column_stack(
        (length_counts.reshape(-1, n_bins), max_repeats, n_repeats, n_adjacent_repeats)
    )
    ratios = np.column_stack((char_ratios, counts / (n_words[:, None] + 1)))
    size_features = np.column_stack(
        (np.log1p(n_words), (n_words + 1) ** -0.5, 10 / (n_words + 10))
    )
    return np.column_stack((np.sqrt(ratios), size_features))
