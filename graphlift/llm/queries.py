"""Predefined corpus jobs. Each takes ``(spark, data_dir)`` and processes a full table."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    crc32,
    length,
    octet_length,
    sha2,
    size,
    sort_array,
    zeroifnull,
)

from graphlift.llm import licenses, quality
from graphlift.llm.decontamination import find_overlaps
from graphlift.llm.html_extraction import extract_main_text
from graphlift.llm.language import fit_languages
from graphlift.llm.mixing import plan_mix, round_robin_weights
from graphlift.llm.near_duplicates import near_duplicate_groups
from graphlift.llm.odd_sketches import SketchConfig
from graphlift.llm.token_counts import fit_token_counter
from graphlift.llm.toxicity import fit_toxicity
from graphlift.queries.datasets import table
from graphlift.storage.scratch import materialize

SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
TOXIC_SCORE = 0.7


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "documents", spread=True)


def is_in_fold(fold: int, n_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Null IDs belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate words per document for a data mix of 1.5x the corpus size, capped at two epochs."""
    docs = _load_documents(spark, data_dir)
    plan = plan_mix(docs, round_robin_weights(SOURCE_WEIGHTS), MIX_BUDGET, max_epochs=2)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's verbatim benchmark overlap and summarize the matching items."""
    docs = _load_documents(spark, data_dir).select("doc_id", "text")
    return find_overlaps(docs, table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def count_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context window."""
    docs = _load_documents(spark, data_dir)
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    counts = docs.select(
        "doc_id",
        zeroifnull(octet_length("text")).cast("long").alias("n_bytes"),
        fit_token_counter(docs, path).count("text").alias("n_tokens"),
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each HTML page."""
    pages = table(spark, data_dir, "pages", spread=True)
    extracted = pages.select("page_id", "url", extract_main_text("html").alias("text"))
    return extracted.withColumn("n_chars", length("text").cast("long"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out one third of the labels from training."""
    docs = _load_documents(spark, data_dir)
    held_out = is_in_fold(1, 3)
    model = fit_toxicity(docs, table(spark, data_dir, "labels").filter(~held_out))
    score = model.assess("text")["score"]
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= TOXIC_SCORE).cast("int"))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out one fifth of the labels from training."""
    docs = _load_documents(spark, data_dir)
    held_out = is_in_fold(0, 5)
    ranker = quality.fit_labels(
        docs, table(spark, data_dir, "labels").filter(~held_out)
    )
    strengths = materialize(
        docs.select("doc_id", ranker.strength("text").alias("strength"))
    )
    score = quality.quality_score(
        col("strength"), quality.quantile_threshold(strengths, ranker)
    )
    scored = strengths.select(
        "doc_id", held_out.alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= quality.PASS_SCORE).cast("int")
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates, linking documents with word bigram Jaccard similarity >= 0.8."""
    return near_duplicate_groups(
        _load_documents(spark, data_dir), SketchConfig(shingle_words=2)
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one third of the documents from training."""
    docs = _load_documents(spark, data_dir)
    held_out = is_in_fold(1, 3)
    prediction = fit_languages(docs.filter(~held_out)).identify("text")
    return docs.select(
        "doc_id",
        held_out.alias("held_out"),
        prediction["lang"].alias("lang_pred"),
        prediction["score"].alias("score"),
    )


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate license name mentions and detect license notices in each document."""
    mentioned_labels = sort_array(array_distinct("mentions.label"))
    return licenses.scan_licenses(_load_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size("mentions").cast("long").alias("n_base"),
        array_min("mentions.word").alias("first_word"),
        array_max("mentions.word").alias("last_word"),
        array_join(mentioned_labels, ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )
