"""Tests for each pipeline stage on injected documents, and for held-out label leakage in jobs."""

import zlib

import pytest
from pyspark.sql.functions import col, lit, when

import corpus_pipeline
from graphlift.llm import queries
from graphlift.queries.datasets import table, table_path
from graphlift.storage.scratch import materialize
from tests.llm.texts import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS
from tests.support import assert_rows, make_df, collect_rows

CONFLICTING_COLUMNS = (
    "label",
    "score",
    "strength",
    "kept",
    "digest",
    "matches",
    "size",
    "copies",
    "row",
)


def collect_doc_ids(docs) -> set:
    return {doc_id for (doc_id,) in collect_rows(docs.select("doc_id"))}


def test_each_filter_stage_removes_its_injected_document(spark, data_dir, duck):
    (clean_id, clean_text), (_, other_text) = duck.sql("""
        SELECT doc_id, text FROM documents JOIN labels USING (doc_id)
        WHERE quality = 1 AND lang = 'en' AND length(text) > 1400 ORDER BY doc_id LIMIT 2
    """).fetchall()
    [(benchmark_text,)] = duck.sql("SELECT max(text) FROM benchmark").fetchall()
    # One synthetic document for each of the four filters.
    injected = {
        -1: "Τα παιδιά παίζουν στον κήπο",
        -2: "!! ".join(clean_text.upper().split()),
        10**9: clean_text + " Added.",
        -4: f"{other_text[:600]} {benchmark_text}",
    }
    injected_df = make_df(
        spark, DOCUMENTS_SCHEMA, [(*row, None, "src0") for row in injected.items()]
    )
    docs = table(spark, data_dir, "documents").unionByName(
        injected_df, allowMissingColumns=True
    )
    columns = docs.columns
    ids_before = collect_doc_ids(docs)
    for (_, stage), doc_id in zip(corpus_pipeline.STAGES, injected):
        docs = materialize(stage(spark, docs, data_dir))
        ids_after = collect_doc_ids(docs)
        assert docs.columns == columns and (
            ids_before - ids_after
        ) & injected.keys() == {doc_id}
        assert clean_id in ids_after and len(ids_after) > 0.8 * len(ids_before)
        ids_before = ids_after

    mixed = corpus_pipeline.run(spark, data_dir)
    assert mixed.columns == [*columns, "epoch"]
    assert len(collect_doc_ids(mixed) - ids_before) <= 0.01 * len(ids_before)
    assert mixed.count() == pytest.approx(1.5 * len(ids_before), rel=0.15)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, data_dir, name, stage):
    rows = [(n, text, "en", "a") for n, text in enumerate(EDGE_CASE_TEXTS, -20)]
    rows += [
        (None, "plain words without an id"),
        *[(-1, "a plain repeated row", "en")] * 2,
        (),
    ]
    docs = make_df(spark, DOCUMENTS_SCHEMA, rows).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("own"))
    )
    result = stage(spark, docs, data_dir).drop("epoch")
    assert result.columns == docs.columns
    retained = collect_rows(result)
    assert set(retained) <= set(collect_rows(docs)) and {None, -1} <= {
        row[0] for row in retained
    }
    assert_rows(stage(spark, docs.limit(0), data_dir), [])


@pytest.mark.parametrize(
    ("job", "fold", "folds"),
    [
        (queries.score_toxicity, 1, 3),
        (queries.score_quality, 0, 5),
        (queries.identify_languages, 1, 3),
    ],
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, data_dir, tmp_path, job, fold, folds
):
    def replace_held_out(name, value):
        return when(queries.is_in_fold(fold, folds), value).otherwise(col(name))

    label_changes = {
        name: replace_held_out(name, 1 - col(name)) for name in ("toxic", "quality")
    }
    doc_changes = {"lang": replace_held_out("lang", "xx"), "source": lit("other")}
    for name, changes in (("labels", label_changes), ("documents", doc_changes)):
        modified_df = table(spark, data_dir, name).withColumns(changes).repartition(3)
        modified_df.write.parquet(table_path(str(tmp_path), name))
    baseline = collect_rows(job(spark, data_dir))
    assert all(
        held_out == (zlib.crc32(b"%d" % key) % folds == fold)
        for key, held_out, *_ in baseline
    )
    assert_rows(job(spark, str(tmp_path)), baseline)
