"""Find and remove training documents that contain verbatim benchmark text.

Each task splits its documents into shards and builds a word-level suffix array for each shard.
Binary-searching it for every suffix of every benchmark item gives the longest verbatim matches and
their positions. The benchmark is broadcast to avoid shuffling the corpus.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode_outer,
    greatest,
    lit,
    sha2,
    size,
    sort_array,
    struct,
)

from graphlift.llm import arrays
from graphlift.llm.frames import materialize_lookup_table
from graphlift.llm.suffix_array import SuffixArray
from graphlift.storage.scratch import AppendOnlyScratchTable

WINDOW_WORDS = 10
SHARD_BYTES = 1 << 20
BROADCAST_BYTES = 32 << 20

_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_MATCH_SCHEMA = (
    "struct<start: bigint, length: bigint, item_id: string, item_start: bigint>"
)
_SEARCH_RESULT_SCHEMA = f"struct<n_words: bigint, matches: array<{_MATCH_SCHEMA}>>"


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Annotate each row with the overlaps between its ``text`` and the benchmark.

    ``benchmark`` has ``item_id`` and ``text`` columns. A match spans at least ``window`` words or a
    whole item. The added columns, which replace any of the same name, are ``n_words``; ``matches``
    with ``start``, ``length``, ``item_id`` and ``item_start``, measured in words with zero-based
    offsets; ``n_hit``, the number of words in any match; ``item_ids``, as sorted strings; and
    ``contaminated``.

    Texts and items that are null or have no words match nothing. An item with a null id still marks
    a row as contaminated, but is omitted from ``item_ids``. Items are deduplicated, while duplicate
    documents each keep their row. Empty input gives empty output. A task needs about 20 times the
    size of its longest text or shard in memory.

    A benchmark larger than ``broadcast_bytes`` is searched one block at a time, in passes that
    store only their matches. Each shard requires a full search of the block, so use large shards.
    """
    sc = docs.sparkSession.sparkContext
    blocks = _benchmark_blocks(benchmark, broadcast_bytes)

    def search(block: Broadcast) -> Column:
        search_fn = partial(_search_shard, benchmark=block, window=window)
        return arrays.map_texts(search_fn, _SEARCH_RESULT_SCHEMA, "text", shard_bytes)

    first_result = search(sc.broadcast(next(blocks)))
    join_key = sha2("text", 256)
    df = docs.drop("n_words", "matches").alias("doc")
    matches = first_result["matches"]
    extra_matches = AppendOnlyScratchTable()
    for block in map(sc.broadcast, blocks):
        hits = docs.select("text", explode_outer(search(block)["matches"])).dropna()
        extra_matches.add(
            hits.select(join_key.alias("key"), "col"), rows_written=count("key")
        )
        block.destroy()
    if extra_matches.metrics:
        matches_by_text = (
            extra_matches.read().groupBy("key").agg(collect_set("col").alias("more"))
        )
        match_lookup = materialize_lookup_table(matches_by_text).alias("stored")
        df = df.join(match_lookup, join_key == col("stored.key"), "left")
        matches = concat(matches, coalesce("stored.more", array()))
    new_cols = first_result["n_words"].alias("n_words"), sort_array(matches).alias(
        "matches"
    )
    df = df.select("doc.*", *new_cols)
    return df.withColumns(
        {
            "n_hit": _count_covered_words(col("matches")),
            "item_ids": sort_array(array_compact(array_distinct("matches.item_id"))),
            "contaminated": size("matches") > 0,
        }
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Return the rows for which :func:`find_overlaps` finds no match, with columns unchanged."""
    overlaps = find_overlaps(
        docs.select("text", struct("*").alias("row")), benchmark, window
    )
    return overlaps.filter(~col("contaminated")).select("row.*")


def _benchmark_blocks(benchmark: DataFrame, max_bytes: int) -> Iterator[tuple]:
    """Yield item ids and tokenized texts in size-bounded blocks, always at least one."""
    items = benchmark.select(
        col("item_id").cast("string"), arrays.to_valid_utf8("text")
    ).distinct()
    ids, texts, block_bytes = [], [], 0
    for item_id, text in items.toLocalIterator():
        item_bytes = len(text.encode()) + len(item_id or "")
        if ids and block_bytes + item_bytes > max_bytes:
            yield _tokenize_block(ids, texts)
            ids, texts, block_bytes = [], [], 0
        ids.append(item_id)
        texts.append(text)
        block_bytes += item_bytes
    yield _tokenize_block(ids, texts)


def _tokenize_block(ids: list[str | None], texts: list[str]) -> tuple:
    words = arrays.split_words(pa.array(texts, pa.large_string()), _SEPARATORS)
    return (
        pa.array(ids, pa.string()),
        words.vocabulary,
        *_append_sentinels(words.ids, words.bounds, -1),
    )


def _search_shard(texts: pa.Array, benchmark: Broadcast, window: int) -> pa.Array:
    item_ids, item_vocabulary, item_words, item_starts = benchmark.value
    words = arrays.split_words(texts, _SEPARATORS)
    tokens, doc_starts = _append_sentinels(words.ids + 1, words.bounds, 0)
    shard_token_ids = (
        pc.add(pc.index_in(item_vocabulary, words.vocabulary), 1)
        .fill_null(-1)
        .to_numpy()
    )
    query = np.append(shard_token_ids, np.int32(-1))[item_words]

    suffixes, min_lengths = _find_candidate_windows(query, np.diff(item_starts), window)
    shard_pos, query_pos, lengths = SuffixArray(tokens, window).longest_matches(
        query, suffixes, min_lengths
    )

    doc_idx = np.searchsorted(doc_starts, shard_pos, "right") - 1
    item_idx = np.searchsorted(item_starts, query_pos, "right") - 1
    matches = arrays.to_struct_array(
        start=shard_pos - doc_starts[doc_idx],
        length=lengths,
        item_id=item_ids.take(item_idx),
        item_start=query_pos - item_starts[item_idx],
    )
    offsets = arrays.sizes_to_offsets(np.bincount(doc_idx, minlength=len(texts)))
    matches_by_doc = arrays.to_list_array(matches.take(np.argsort(doc_idx)), offsets)
    return arrays.to_struct_array(n_words=np.diff(words.bounds), matches=matches_by_doc)


def _find_candidate_windows(
    query: np.ndarray, item_sizes: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each window whose words all occur in the shard."""
    min_lengths = np.repeat(np.clip(item_sizes - 1, 1, window), item_sizes)
    stops = np.flatnonzero(query < 0)
    max_lengths = np.repeat(stops, np.diff(stops, prepend=-1)) - np.arange(len(query))
    starts = np.flatnonzero(max_lengths >= min_lengths)
    return starts, min_lengths[starts]


def _append_sentinels(
    ids: np.ndarray, offsets: np.ndarray, sentinel: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word ids with a sentinel after each text, and the updated text offsets."""
    return np.insert(ids, offsets[1:], sentinel), offsets + np.arange(len(offsets))


def _count_covered_words(matches: Column) -> Column:
    """Count the words covered by at least one match. ``matches`` must be sorted by start."""

    def merge(acc: Column, match: Column) -> Column:
        end = greatest(acc["end"], match["start"] + match["length"])
        n_added = end - greatest(acc["end"], match["start"])
        return struct((acc["words"] + n_added).alias("words"), end.alias("end"))

    zero = lit(0).cast("long")
    return aggregate(matches, struct(zero.alias("words"), zero.alias("end")), merge)[
        "words"
    ]
