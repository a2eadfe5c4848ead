"""Build a training mix by filtering, deduplicating, decontaminating and sampling raw documents.

Each stage takes ``(spark, docs, sf_dir)`` and returns the retained rows of ``docs``. Its output is
written to Parquet before the next stage reads it, so executor loss recomputes at most one stage.

All stages preserve extra columns, except that the last overwrites ``epoch``, and return empty
output for empty input. Null or blank text is dropped by the first two stages and passes through
the others. Null ids and sources are treated like any other value. Duplicate rows and tied texts are
kept or dropped together, except in deduplication, which keeps the row with the smallest id. Texts
are never truncated; a task needs memory of about 20 times the size of the longest text.
"""

from pyspark.sql import DataFrame, SparkSession

from graphlift.llm.decontamination import decontaminate
from graphlift.llm.language import fit_languages, filter_known_languages
from graphlift.llm.mixing import mix, round_robin_weights
from graphlift.llm.near_duplicates import drop_near_duplicates
from graphlift.llm.quality import fit_labels, filter_by_quality
from graphlift.llm.queries import MIX_BUDGET, SOURCE_WEIGHTS
from graphlift.queries.datasets import table
from graphlift.session import configure
from graphlift.storage.outputs import write_table
from graphlift.storage.scratch import create_scratch_folder, scratch_scope


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents not confidently identified as one of the corpus's labelled languages."""
    configure(spark)
    return filter_known_languages(docs, fit_languages(docs))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the lowest-scoring documents, estimating the fraction to drop from the labels."""
    return filter_by_quality(docs, fit_labels(docs, table(spark, sf_dir, "labels")))


def drop_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    return decontaminate(docs, table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice to match the source weights; ``epoch`` numbers each copy."""
    return mix(docs, round_robin_weights(SOURCE_WEIGHTS), MIX_BUDGET, max_epochs=2)


STAGES = [
    ("language_id", filter_languages),
    ("quality_classifier", filter_quality),
    ("minhash_near_dedup", drop_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the training mix."""
    docs = table(spark, sf_dir, "documents")
    scratch_dir = create_scratch_folder(spark)
    for name, stage in STAGES:
        with scratch_scope():
            docs = write_table(stage(spark, docs, sf_dir), f"{scratch_dir}/{name}")
    return docs
