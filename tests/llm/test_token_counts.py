"""Tests for token counts against the reference tokenizer libraries."""

import os
import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from graphlift.llm import arrays, queries, token_counts
from graphlift.llm.token_counts import fit_token_counter
from tests.llm.texts import EDGE_CASE_TEXTS, documents, get_executed_plan
from tests.support import assert_rows

# Contractions, whitespace variants, a special token, and letters added in Unicode 15 to 17.
TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85 ᠎ a1!é²東📦'",
    "  ",
    "'s",
    "'LL",
    "<|endoftext|>",
    "<|end",
]
TEXT_FRAGMENTS += [
    "\U00011f04",
    "\U0002ebf0",
    "Ᲊ",
    "\U00010d4a",
    "\U000323b0",
    " word",
    "é",
]


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_counts(name: str, texts: list) -> list[int]:
    texts = [text or "" for text in texts]
    if name.endswith(".model"):
        return list(
            map(
                len,
                SentencePieceProcessor(model_file=tokenizer_path(name)).encode(texts),
            )
        )
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return list(map(len, tokenizer.encode_batch(texts, add_special_tokens=False)))


def make_edge_case_texts() -> list[str]:
    rng = random.Random(0)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(9))) for _ in range(3_000)
    ]


@pytest.mark.parametrize(
    ("name", "options"),
    [
        ("byte_bpe_50k.json", {}),
        (
            "byte_bpe_50k.json",
            {"table_entries": 3, "sample_docs": 50, "cache_bytes": 200},
        ),
        ("word_bpe_49k.json", {}),
        ("piece_bpe_32k.model", {}),
    ],
)
def test_counts_are_exact_regardless_of_lookup_table_and_cache_size(
    spark, name, options
):
    texts = [*EDGE_CASE_TEXTS, *make_edge_case_texts()]
    docs = documents(spark, texts).withColumns(dict.fromkeys(("key", "length"), lit(0)))
    counts_df = docs.select(
        "doc_id", fit_token_counter(docs, tokenizer_path(name), **options).count("text")
    )
    assert_rows(counts_df, enumerate(reference_token_counts(name, texts)))
    assert "Exchange" not in get_executed_plan(counts_df)


def test_lookup_table_contains_only_frequent_pieces(spark):
    docs = documents(spark, [" common qxzqxz common qxzqxz once"])
    table = fit_token_counter(docs, tokenizer_path(queries.TOKENIZER)).shared.value[
        "table"
    ]
    pieces = [" common", " qxzqxz", " once", " never"]
    keys = arrays.hash_strings(pa.array(pieces)).view("int64")
    expected = [*reference_token_counts(queries.TOKENIZER, pieces[:2]), 0, 0]
    assert token_counts._lookup_lengths(keys, *table).tolist() == expected


def test_counter_fitted_on_empty_input_counts_tokens(spark):
    counter = fit_token_counter(documents(spark, []), tokenizer_path(queries.TOKENIZER))
    assert_rows(documents(spark, []).select(counter.count("text")), [])
    assert_rows(documents(spark, ["Hello world"]).select(counter.count("text")), [(2,)])


def test_sample_data_counts_match_reference_tokenizer(spark, data_dir, duck):
    ids, texts = zip(
        *duck.sql("SELECT doc_id, coalesce(text, '') FROM documents").fetchall()
    )
    counts = reference_token_counts(queries.TOKENIZER, list(texts))
    expected = [
        (i, len(t.encode()), n, n > 1024) for i, t, n in zip(ids, texts, counts)
    ]
    assert_rows(queries.count_tokens(spark, data_dir), expected)
