"""Synthetic text helpers and edge cases that every corpus operator must handle."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "12 + 34 = 46 ?!",
    "\0 nul \x1c\x85   odd　spaces",
    "İSTANBUL Straße 東京 📦📦 é",
    "w" * 70_000,
    "again and " * 150_000,
]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential IDs starting at 0."""
    return make_df(spark, DOCUMENTS_SCHEMA, enumerate(texts))


def random_words(seed: int, length: int, vocabulary: int = 5_000) -> list[str]:
    """Return ``length`` random words, deterministic for a given seed."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def whitespace_tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def collect_sorted_by_id(df: DataFrame) -> list:
    """Collect the rows and sort them by the first column."""
    return sorted(df.collect(), key=lambda row: row[0])


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString().partition("== Initial")[0]
