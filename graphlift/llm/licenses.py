"""Detect license notices with an exact set-similarity join between text blocks and templates.

A token is a word bigram. A block matches a template if it contains a given percentage of the
template's distinct tokens, so matching tolerates line wrapping, comment markers and light edits.

Texts are read once and never shuffled: each block retains only tokens that occur in a template.
Tokens are sorted by ascending frequency across all blocks. Two sets with enough overlap must share
a token near the start of that order, so only their prefixes are joined (prefix filtering). Length
and positional filters prune further candidates, and the exact overlap is computed for the rest.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_max,
    array_union,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    inline,
    monotonically_increasing_id,
    posexplode,
    sha2,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)

from graphlift.llm import arrays
from graphlift.llm.frames import materialize_lookup_table
from graphlift.llm.license_notices import LICENSE_NAMES, TEMPLATES, Notice
from graphlift.operators.frames import constant_array, create_local_df
from graphlift.storage.scratch import materialize

# Score for a text that mentions a license by name but matches no template.
NAMED_ONLY_SCORE = 0.5

_PUNCTUATION = bytes(code for code in range(128) if not chr(code).isalnum())
_SCAN_RESULT_SCHEMA = """struct<
    n_words: long,
    mentions: array<struct<label: string, word: long>>,
    blocks: array<struct<start: long, tokens: array<int>>>>"""


@dataclass(frozen=True)
class ScanConfig:
    """Scan settings: notice ``templates``, license ``names`` and minimum containment ``percent``.

    Blocks start every ``stride`` words and are two strides long. The stride is raised to at least
    the length of the longest template, so every notice fits entirely within some block.
    """

    templates: Sequence[Notice] = TEMPLATES
    names: Sequence[Notice] = LICENSE_NAMES
    percent: int = 80
    stride: int = 64

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError("percent must be above 0 and at most 100")
        if not all(self.token_sets) or not all(
            _tokenize(name.text) for name in self.names
        ):
            raise ValueError("a template needs two words or more, and a name one")

    @cached_property
    def step(self) -> int:
        """The effective stride between consecutive blocks, in words."""
        return max(
            [
                1,
                self.stride,
                *(len(_tokenize(template.text)) for template in self.templates),
            ]
        )

    @cached_property
    def tokens(self) -> list[tuple[str, str]]:
        """The sorted, distinct tokens of all templates. A token's index is its ID."""
        return sorted(
            {
                bigram
                for template in self.templates
                for bigram in pairwise(_tokenize(template.text))
            }
        )

    @cached_property
    def token_sets(self) -> list[set[int]]:
        """The set of token IDs for each template."""
        token_to_id = {token: i for i, token in enumerate(self.tokens)}
        return [
            {token_to_id[bigram] for bigram in pairwise(_tokenize(template.text))}
            for template in self.templates
        ]

    def read(self, text: Column | str) -> Column:
        """Parse a text into a struct of ``n_words``, license ``mentions`` and token ``blocks``."""
        tokenized_names = [(name.label, _tokenize(name.text)) for name in self.names]
        vocabulary = sorted(
            {
                word
                for words in (*self.tokens, *(w for _, w in tokenized_names))
                for word in words
            }
        )
        word_to_id = {word: i for i, word in enumerate(vocabulary, 1)}
        base, step = len(vocabulary) + 1, self.step
        codes = np.array(
            [
                word_to_id[left] * base + word_to_id[right]
                for left, right in self.tokens
            ],
            int,
        )
        phrases = [
            (label, [word_to_id[word] for word in words])
            for label, words in tokenized_names
        ]

        def scan_batch(texts: pa.Array) -> pa.Array:
            tokenized = arrays.split_words(texts, _PUNCTUATION)
            vocab_indices = pc.index_in(
                tokenized.vocabulary, pa.array(vocabulary, pa.large_string())
            )
            words = (vocab_indices.fill_null(-1).to_numpy().astype(np.int64) + 1)[
                tokenized.ids
            ]
            return arrays.to_struct_array(
                n_words=np.diff(tokenized.bounds),
                mentions=_find_mentions(words, tokenized.bounds, phrases),
                blocks=_build_token_blocks(words, tokenized.bounds, base, codes, step),
            )

        return arrays.map_texts(scan_batch, _SCAN_RESULT_SCHEMA, text)


def scan_licenses(docs: DataFrame, config: ScanConfig | None = None) -> DataFrame:
    """Find license mentions and notices in each row of ``doc_id`` and ``text``.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased, indexed from 0.
    ``mentions`` lists the ``label`` and starting ``word`` of each occurrence of a license name.
    ``matches`` lists the block ``start``, ``template`` index, ``label`` and ``containment`` of each
    block-template match. ``labels`` is the sorted union of the labels in both. ``score`` is the
    highest containment, or :data:`NAMED_ONLY_SCORE` if there are only mentions, or 0 otherwise.

    Null text is treated as empty. Rows are scanned independently, even with null or duplicate IDs,
    and all tied templates are reported. Other columns are ignored, and empty input yields empty
    output. A task needs memory of about 15 times the size of the longest text.
    """
    config = config or ScanConfig()
    parsed = docs.select("doc_id", config.read("text").alias("read")).select(
        "doc_id", "read.*"
    )
    materialized = materialize(parsed.withColumn("row", monotonically_increasing_id()))
    blocks = materialized.select("row", inline("blocks"))
    pairs = containment_join(blocks, config.token_sets, config.percent)
    labels = constant_array([template.label for template in config.templates], "string")
    label = get(labels, col("template")).alias("label")
    match = struct("start", "template", label, "containment")
    matches_by_row = pairs.groupBy("row").agg(
        sort_array(collect_list(match)).alias("matches")
    )
    matches = coalesce("matches", array())
    mention_score = when(F.size("mentions") > 0, NAMED_ONLY_SCORE).otherwise(0.0)
    return materialized.join(matches_by_row, "row", "left").select(
        "doc_id",
        "n_words",
        "mentions",
        matches.alias("matches"),
        sort_array(array_union("mentions.label", matches["label"])).alias("labels"),
        coalesce(array_max(matches["containment"]), mention_score).alias("score"),
    )


def filter_by_license(
    docs: DataFrame, excluded_labels: Collection[str], config: ScanConfig | None = None
) -> DataFrame:
    """Drop rows whose ``text`` contains a notice for a license in ``excluded_labels``.

    All columns are preserved. A mention alone is not a notice, so text about a license is kept.
    Filtering depends only on the text: null and empty texts are kept, and duplicates get the same
    result regardless of ID. Empty input yields empty output. Raises ``ValueError`` for a label that
    no template has, so a typo cannot silently disable the filter.
    """
    config = config or ScanConfig()
    if unknown := set(excluded_labels) - {
        template.label for template in config.templates
    }:
        raise ValueError(f"no template has the label {min(unknown)!r}")
    digest = unhex(sha2(docs["text"], 256))
    scanned = scan_licenses(docs.select(digest.alias("doc_id"), "text"), config)
    is_excluded = arrays_overlap(
        "matches.label", constant_array(sorted(excluded_labels), "string")
    )
    excluded_digests = materialize_lookup_table(
        scanned.filter(is_excluded).select("doc_id").distinct()
    )
    return docs.join(
        excluded_digests, digest == excluded_digests["doc_id"], "left_anti"
    )


def containment_join(
    blocks: DataFrame, token_sets: Sequence[set[int]], percent: int
) -> DataFrame:
    """Join each row to every set of which its distinct ``tokens`` cover at least ``percent``.

    Adds the set's index as ``template`` and the covered fraction as ``containment``. Token IDs are
    zero-based, and every token in a row must belong to at least one set.
    """
    overlap = F.size(array_intersect("ranks", "template_ranks"))
    return (
        find_candidate_pairs(blocks, token_sets, percent)
        .filter(overlap >= col("needed"))
        .withColumn("containment", overlap / F.size("template_ranks"))
        .select(*blocks.drop("tokens").columns, "template", "containment")
    )


def find_candidate_pairs(
    blocks: DataFrame, token_sets: Sequence[set[int]], percent: int
) -> DataFrame:
    """Find candidates for :func:`containment_join` using prefix, length and positional filters.

    Only one count per template token is collected to the driver, and only the sets' prefixes are
    joined to the rows. Neither grows with the row count.
    """
    token_counts = (
        blocks.select(explode("tokens").alias("token")).groupBy("token").count()
    )
    frequency = dict(token_counts.collect())
    vocabulary = range(max(map(max, token_sets), default=-1) + 1)
    token_ranks = np.argsort(
        sorted(vocabulary, key=lambda token: frequency.get(token, 0))
    ).tolist()

    entries = []
    min_overlaps = [-(-percent * len(tokens) // 100) for tokens in token_sets]
    for template, (tokens, min_overlap) in enumerate(zip(token_sets, min_overlaps)):
        ranks = sorted(token_ranks[token] for token in tokens)
        entries += [
            (rank, template, min_overlap, ranks)
            for rank in ranks[: len(ranks) - min_overlap + 1]
        ]
    schema = "rank int, template int, needed int, template_ranks array<int>"
    prefix_index = create_local_df(blocks.sparkSession, entries, schema)

    size = F.size("tokens")
    min_size = min(min_overlaps, default=1)
    rank_lookup = constant_array(token_ranks, "int")
    sorted_ranks = sort_array(
        transform("tokens", lambda token: get(rank_lookup, token))
    )
    prefix = posexplode(F.slice("ranks", 1, size - min_size + 1)).alias(
        "position", "rank"
    )
    probes = (
        blocks.filter(size >= min_size)
        .withColumn("ranks", sorted_ranks)
        .select("*", prefix)
    )
    preceding_ranks = F.slice("ranks", 1, col("position"))
    return (
        probes.join(prefix_index, "rank")
        .filter(size >= col("needed"))
        .filter(size - col("position") >= col("needed"))
        # Keep each pair only at its first shared token to deduplicate without a shuffle.
        .filter(~arrays_overlap(preceding_ranks, "template_ranks"))
    )


def _tokenize(text: str) -> list[str]:
    tokenized = arrays.split_words(pa.array([text], pa.large_string()), _PUNCTUATION)
    return tokenized.vocabulary.take(tokenized.ids).to_pylist()


def _filter_in_bounds_starts(
    starts: np.ndarray, length: int, bounds: np.ndarray
) -> np.ndarray:
    """Keep the start offsets whose span of ``length`` words does not cross a text boundary."""
    return starts[starts + length <= bounds[np.searchsorted(bounds, starts, "right")]]


def _find_mentions(
    words: np.ndarray, bounds: np.ndarray, phrases: list[tuple[str, list[int]]]
) -> pa.Array:
    phrase_starts = [np.empty(0, np.int64)]
    for _, phrase in phrases:
        starts = _filter_in_bounds_starts(
            np.flatnonzero(words == phrase[0]), len(phrase), bounds
        )
        for offset, word in enumerate(phrase):
            starts = starts[words[starts + offset] == word]
        phrase_starts.append(starts)
    starts = np.concatenate(phrase_starts)
    phrase_indices = arrays.offsets_to_row_indices(
        arrays.sizes_to_offsets([len(hits) for hits in phrase_starts[1:]])
    )
    order = np.argsort(starts, kind="stable")
    mention_offsets = np.searchsorted(starts[order], bounds)
    labels = pa.array([label for label, _ in phrases], pa.string()).take(
        phrase_indices[order]
    )
    positions = starts[order] - bounds[arrays.offsets_to_row_indices(mention_offsets)]
    return arrays.to_list_array(
        arrays.to_struct_array(label=labels, word=positions), mention_offsets
    )


def _build_token_blocks(
    words: np.ndarray, bounds: np.ndarray, base: int, codes: np.ndarray, step: int
) -> pa.Array:
    """Collect the distinct tokens that start in each block, omitting blocks with no tokens."""
    starts = _filter_in_bounds_starts(
        np.flatnonzero((words[:-1] > 0) & (words[1:] > 0)), 2, bounds
    )
    starts = starts[np.isin(words[starts] * base + words[starts + 1], codes)]
    tokens = np.searchsorted(codes, words[starts] * base + words[starts + 1])
    text_ids = np.searchsorted(bounds, starts, "right") - 1
    block_ids = (starts - bounds[text_ids]) // step
    entries = np.concatenate(
        [
            np.column_stack((text_ids, block, tokens))
            for block in (block_ids - 1, block_ids)
        ]
    )
    entries = np.unique(entries[entries[:, 1] >= 0], axis=0)
    block_offsets = np.flatnonzero(
        np.diff(entries[:, :2], axis=0, prepend=-1).any(axis=1)
    )
    block_tokens = arrays.to_list_array(
        entries[:, 2].astype(np.int32), np.append(block_offsets, len(entries))
    )
    blocks = arrays.to_struct_array(
        start=entries[block_offsets, 1] * step, tokens=block_tokens
    )
    return arrays.to_list_array(
        blocks, np.searchsorted(entries[block_offsets, 0], np.arange(len(bounds)))
    )
