"""Flat-array text utilities for operators that process Arrow batches inside a task."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

BLOCK_BYTES = 1 << 20
# Per-row overhead added to the text size, to limit the row count in blocks of short texts.
_ROW_BYTES = 512


def to_valid_utf8(text: Column | str) -> Column:
    """Return valid UTF-8, replacing nulls with empty strings and invalid bytes with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    text: Column | str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``func`` to a text column in an Arrow UDF, one block of complete texts at a time."""

    @arrow_udf(return_type)
    def apply_per_block(texts: pa.Array) -> pa.Array:
        result = pa.concat_arrays(
            [func(block) for _, block in blocks(texts, block_bytes)]
        )
        # Workers are reused across tasks and would otherwise retain their peak memory allocation.
        pa.default_memory_pool().release_unused()
        return result

    return apply_per_block(to_valid_utf8(text))


def blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[slice, pa.Array]]:
    """Split a batch into blocks of bounded size. An oversized text gets its own block."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_BYTES
    for row_slice in batch_slices(sizes, block_bytes):
        yield row_slice, texts[row_slice].cast(pa.large_string())


def batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``limit``, or one oversized item."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def sizes_to_offsets(sizes) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element in a flattened array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def to_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return a block's UTF-8 bytes and the byte offsets of its texts."""
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


class TokenizedBlock(NamedTuple):
    """A block's dictionary-encoded words. Text ``i`` has ``ids[bounds[i]:bounds[i + 1]]``."""

    ids: np.ndarray
    vocabulary: pa.Array
    bounds: np.ndarray


def split_words(texts: pa.Array, separators: bytes = b"") -> TokenizedBlock:
    """Lowercase A-Z and split on ASCII whitespace and the ASCII ``separators``."""
    data, offsets = to_utf8_buffer(texts)
    normalized = data.lower().translate(
        bytes.maketrans(separators, b" " * len(separators))
    )
    buffers = pa.py_buffer(offsets), pa.py_buffer(normalized)
    word_lists = pc.ascii_split_whitespace(
        pa.LargeStringArray.from_buffers(len(texts), *buffers)
    )
    is_nonempty = pc.binary_length(word_lists.values).to_numpy() > 0
    encoded = word_lists.values.filter(is_nonempty).dictionary_encode()
    word_offsets = sizes_to_offsets(is_nonempty)[word_lists.offsets.to_numpy()]
    return TokenizedBlock(encoded.indices.to_numpy(), encoded.dictionary, word_offsets)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across machines."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a pseudorandom bijection on 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def to_struct_array(**fields) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )


def to_list_array(values, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one list per row."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
