"""Exact token counting with a two-tier lookup of pre-token lengths.

A byte-level BPE tokenizer splits text into pre-tokens (roughly words) and encodes each one
independently, so a text's token count is the sum of its pre-tokens' encoded lengths. Frequent
pre-tokens are looked up in a broadcast hash table. The rest are encoded on demand and cached per
worker. Counting is map-only and never shuffles pre-tokens.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
import tokenizers
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame

from graphlift.llm import arrays

TABLE_ENTRIES = 1 << 17
SAMPLE_DOCS = 10_000
CACHE_BYTES = 48 << 20

_SAMPLE_TASKS = 8
# Python's memory overhead for a cached string and its dict slot, excluding the characters.
_ENTRY_BYTES = 100
# The split pattern used by the byte-level pre-tokenizer.
_BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@dataclass(frozen=True)
class TokenCounter:
    """A tokenizer and its lookup table of frequent pre-tokens, broadcast to the executors."""

    shared: Broadcast

    def count(self, text: Column | str) -> Column:
        """Return the number of tokens in each full text, or 0 for null.

        No special tokens are added, and there is no padding or truncation. Special token strings
        in the text are counted according to the tokenizer library's default behavior.
        """
        return arrays.map_texts(
            partial(_count_block_tokens, shared=self.shared), "bigint", text
        )


def fit_token_counter(
    docs: DataFrame,
    tokenizer_path: str,
    table_entries: int = TABLE_ENTRIES,
    sample_docs: int = SAMPLE_DOCS,
    cache_bytes: int = CACHE_BYTES,
) -> TokenCounter:
    """Build a token counter from a ``tokenizers`` .json or a SentencePiece .model file.

    The lookup table holds the ``table_entries`` most frequent pre-tokens in the ``text`` of about
    ``sample_docs`` rows, and is empty if there are none. It is only an optimization and never
    affects the counts. Tokenizers that are not byte-level have no reusable pre-tokens and encode
    each text in full.
    """
    path = Path(tokenizer_path)
    source = path.read_bytes(), path.suffix, cache_bytes
    texts = docs.select(arrays.to_valid_utf8("text"))
    sample = texts.sample(min(1.0, sample_docs / max(1, docs.count())), seed=0)
    frequent_pretokens = sample.repartition(_SAMPLE_TASKS).mapInArrow(
        partial(_find_frequent_pretokens, source=source, entries=table_entries),
        "key bigint, length bigint, uses bigint",
    )
    totals = (
        frequent_pretokens.toArrow()
        .group_by(["key", "length"])
        .aggregate([("uses", "sum")])
    )
    top_pretokens = totals.sort_by([("uses_sum", "descending")])[:table_entries]
    table = _build_hash_table(
        top_pretokens["key"].to_numpy(), top_pretokens["length"].to_numpy()
    )
    shared = docs.sparkSession.sparkContext.broadcast(
        {"source": source, "table": table}
    )
    return TokenCounter(shared)


class _CachedEncoder:
    """A per-worker tokenizer that caches encoded lengths."""

    def __init__(self, model_bytes: bytes, suffix: str, cache_bytes: int):
        self._cache: dict[str, int] = {}
        self._cache_bytes = cache_bytes
        self._room = cache_bytes
        self._pattern = self._pieces_model = None
        if suffix == ".model":
            self._pieces_model = sentencepiece.SentencePieceProcessor(
                model_proto=model_bytes
            )
            return
        self._tokenizer = tokenizers.Tokenizer.from_buffer(model_bytes)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        longest_first = sorted(
            (token.content for token in added_tokens), key=len, reverse=True
        )
        self._added = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )
        self._agreed: set[str] = set()
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if (
            isinstance(pre_tokenizer, tokenizers.pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and self._tokenizer.normalizer is None
            and not any(
                token.lstrip or token.rstrip or token.single_word
                for token in added_tokens
            )
        ):
            self._pattern = regex.compile(_BYTE_LEVEL_PATTERN)

    def split(self, text: str) -> list[str]:
        """Split text into pre-tokens, or return it unsplit if only the tokenizer can split it."""
        if self._pattern is None:
            return [text]
        if not text.isascii() and not all(
            map(self._cut_alike, set(text) - self._agreed)
        ):
            return [text]
        first, *rest = self._added.split(text)
        pretokens = self._pattern.findall(first)
        for token, following_text in zip(rest[::2], rest[1::2]):
            pretokens += [token, *self._pattern.findall(following_text)]
        return pretokens

    def lengths(self, pretokens: list[str]) -> list[int]:
        """Return the token count of each distinct pre-token, first clearing the cache if full."""
        if self._room < 0:
            self._cache, self._room = {}, self._cache_bytes
        for pretoken in pretokens:
            if pretoken not in self._cache:
                self._cache[pretoken] = self._encoded_length(pretoken)
                self._room -= len(pretoken) + _ENTRY_BYTES
        return [self._cache[pretoken] for pretoken in pretokens]

    def _encoded_length(self, pretoken: str) -> int:
        if self._pieces_model is not None:
            return len(self._pieces_model.encode(pretoken))
        return len(self._tokenizer.encode(pretoken, add_special_tokens=False))

    def _cut_alike(self, character: str) -> bool:
        """Check that both regex engines agree on a character; their Unicode versions may differ."""
        probe = character.join(("a", "a", "1", "1", "!", "!", "\n", "\n"))
        splits = self._tokenizer.pre_tokenizer.pre_tokenize_str(probe)
        if [probe[start:end] for _, (start, end) in splits] == self._pattern.findall(
            probe
        ):
            self._agreed.add(character)
        return character in self._agreed


def _find_frequent_pretokens(
    batches: Iterator[pa.RecordBatch], source: tuple, entries: int
) -> Iterator[pa.RecordBatch]:
    encoder, counts = _CachedEncoder(*source), Counter()
    for batch in batches:
        for text in batch[0]:
            counts.update(encoder.split(text.as_py()))
            if len(counts) > 4 * entries:
                counts = Counter(dict(counts.most_common(entries)))
    pretokens = [
        pretoken for pretoken, count in counts.most_common(entries) if count > 1
    ]
    yield pa.record_batch(
        {
            "key": arrays.hash_strings(pa.array(pretokens, pa.large_string())).view(
                np.int64
            ),
            "length": pa.array(encoder.lengths(pretokens), pa.int64()),
            "uses": pa.array([counts[pretoken] for pretoken in pretokens], pa.int64()),
        }
    )


def _build_hash_table(
    keys: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build an open-addressing table of 64-bit hashes and one-byte lengths, at most half full."""
    capacity = 1 << (2 * len(keys)).bit_length()
    slot_keys = np.zeros(capacity, np.int64)
    slot_lengths = np.zeros(capacity, np.uint8)
    for key, length in zip(keys.tolist(), lengths.tolist()):
        if length <= np.iinfo(np.uint8).max:
            slot = key % capacity
            while slot_lengths[slot]:
                slot = (slot + 1) % capacity
            slot_keys[slot], slot_lengths[slot] = key, length
    return slot_keys, slot_lengths


def _lookup_lengths(
    keys: np.ndarray, slot_keys: np.ndarray, slot_lengths: np.ndarray
) -> np.ndarray:
    """Look up each key's length by linear probing, returning 0 for missing keys."""
    lengths = np.zeros(len(keys), np.int64)
    pending = np.arange(len(keys))
    slots = keys
    while len(pending):
        slots = slots % len(slot_keys)
        is_hit = slot_keys[slots] == keys[pending]
        lengths[pending[is_hit]] = slot_lengths[slots[is_hit]]
        is_collision = ~is_hit & (slot_lengths[slots] > 0)
        pending = pending[is_collision]
        slots = slots[is_collision] + 1
    return lengths


def _count_block_tokens(texts: pa.Array, shared: Broadcast) -> pa.Array:
    # Workers reuse broadcast values across tasks, so an encoder stored there keeps its cache.
    state = shared.value
    if "encoder" not in state:
        state["encoder"] = _CachedEncoder(*state["source"])
    encoder = state["encoder"]
    splits = [encoder.split(text) for text in texts.to_pylist()]
    pretokens = pa.array(
        list(chain.from_iterable(splits)), pa.large_string()
    ).dictionary_encode()
    lengths = _lookup_lengths(
        arrays.hash_strings(pretokens.dictionary).view(np.int64), *state["table"]
    )
    misses = np.flatnonzero(lengths == 0)
    lengths[misses] = encoder.lengths(pretokens.dictionary.take(misses).to_pylist())
    offsets = arrays.sizes_to_offsets(lengths[pretokens.indices.to_numpy()])
    return pa.array(
        np.diff(offsets[arrays.sizes_to_offsets([len(split) for split in splits])])
    )
