"""Locate the text spans matched by a license scan, for manual review or downstream removal."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, get, inline, sha2, size, unhex

from graphlift.llm import arrays
from graphlift.llm.frames import materialize_lookup_table
from graphlift.llm.licenses import ScanConfig, scan_licenses
from graphlift.operators.frames import constant_array
from graphlift.storage.scratch import materialize

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_SPANS = "array<struct<template: int, start: long, end: long, containment: double, notice: string>>"
_SPAN = pa.struct(
    {"template": pa.int32(), "start": pa.int64(), "end": pa.int64()}
    | {"containment": pa.float64(), "notice": pa.string()}
)

_Token = tuple[str, str]


def locate_notices(docs: DataFrame, config: ScanConfig | None = None) -> DataFrame:
    """Return one row per verbatim license ``notice`` in the ``text`` of each ``doc_id``.

    ``start`` (inclusive) and ``end`` (exclusive) are zero-based code point offsets, and ``label``
    comes from the matched ``template``. Each span is the shortest window of a matching block that
    covers all tokens shared with the template; ties resolve to the earliest. Overlapping spans for
    the same template are merged, keeping the highest ``containment``.

    Null or empty texts and empty input produce no rows. Rows with null or duplicate ids are still
    processed, and other columns are ignored. Only matched texts are re-tokenized, which requires
    task memory of about 15x the size of the longest one.
    """
    config = config or ScanConfig()
    templates = [
        {config.tokens[token_id] for token_id in token_ids}
        for token_ids in config.token_sets
    ]
    find_spans = partial(_find_notice_spans, templates, 2 * config.step)

    @arrow_udf(_SPANS)
    def find_spans_udf(texts: pa.Array, matches: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), matches.to_pylist())
        return pa.array([list(find_spans(*row)) for row in rows], pa.list_(_SPAN))

    hashed_docs = docs.select(
        "doc_id", "text", unhex(sha2("text", 256)).alias("digest")
    )
    scan_results = scan_licenses(
        hashed_docs.select(col("digest").alias("doc_id"), "text"), config
    )
    scan_matches = scan_results.filter(size("matches") > 0).select("doc_id", "matches")
    matches_by_digest = materialize(scan_matches.toDF("digest", "matches").distinct())
    matched_docs = hashed_docs.join(
        materialize_lookup_table(matches_by_digest.select("digest")),
        "digest",
        "left_semi",
    )
    notices = inline(find_spans_udf(arrays.to_valid_utf8("text"), "matches"))
    notice_spans = matched_docs.join(matches_by_digest, "digest").select(
        "doc_id", notices
    )
    labels = constant_array([template.label for template in config.templates], "string")
    return notice_spans.withColumn("label", get(labels, col("template")))


def _find_notice_spans(
    templates: Sequence[set[_Token]], block_tokens: int, text: str, matches: list[dict]
) -> Iterator[tuple]:
    lowered = text.encode().lower().decode()
    word_offsets = np.fromiter(
        (word.span() for word in _WORD.finditer(lowered)), np.dtype((np.int64, 2))
    )
    spans_by_template = defaultdict(list)
    for match in matches:
        block = word_offsets[
            match["start"] : match["start"] + block_tokens + 1
        ].tolist()
        tokens = enumerate(pairwise(lowered[start:end] for start, end in block))
        first, last = _find_min_covering_window(
            [item for item in tokens if item[1] in templates[match["template"]]]
        )
        span = block[first][0], block[last + 1][1], match["containment"]
        spans_by_template[match["template"]].append(span)
    for template, spans in sorted(spans_by_template.items()):
        for start, end, containment in _merge_spans(spans):
            yield template, start, end, containment, text[start:end]


def _find_min_covering_window(occurrences: list[tuple[int, _Token]]) -> tuple[int, int]:
    """Return the first and last positions of the shortest window covering every distinct token."""
    n_distinct = len({token for _, token in occurrences})
    window_counts = Counter()
    left = 0
    windows = []
    for position, token in occurrences:
        window_counts[token] += 1
        while window_counts[occurrences[left][1]] > 1:
            window_counts[occurrences[left][1]] -= 1
            left += 1
        if len(window_counts) == n_distinct:
            windows.append((occurrences[left][0], position))
    return min(windows, key=lambda window: window[1] - window[0])


def _merge_spans(
    spans: list[tuple[int, int, float]],
) -> Iterator[tuple[int, int, float]]:
    (start, end, max_containment), *remaining = sorted(spans)
    for next_start, next_end, containment in remaining:
        if next_start >= end:
            yield start, end, max_containment
            start, max_containment = next_start, containment
        end = max(end, next_end)
        max_containment = max(max_containment, containment)
    yield start, end, max_containment
