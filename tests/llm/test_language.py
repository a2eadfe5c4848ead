"""Tests for language identification. The sentences in this module are synthetic."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from graphlift.llm import arrays, language, queries
from graphlift.llm.language import fit_languages, filter_known_languages
from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    get_executed_plan,
)
from tests.support import assert_rows, make_df

TRAINING_TEXTS = {
    "de": "Die Kinder spielen im Garten, und der Hund schläft unter dem Tisch in der Küche.",
    "en": "The children are playing in the garden, and the dog is sleeping under the table.",
    "ru": "Дети играют в саду, а собака спит под столом на кухне.",
}
HELD_OUT_TEXTS = {
    "de": "Der Hund und die Katze spielen.",
    "en": "The cat and the dog are eating.",
    "ru": "Собака играет на кухне.",
}


def make_training_df(spark):
    rows = [(None, text, lang) for lang, text in TRAINING_TEXTS.items()]
    invalid_rows = [(1, "no language"), (2, "42", "xx"), (3, None, "en")]
    return make_df(spark, DOCUMENTS_SCHEMA, [*rows, rows[0], *invalid_rows])


@pytest.fixture(scope="module")
def model(spark):
    return fit_languages(make_training_df(spark).withColumn("profile", lit(0)))


def predict_languages(spark, model, texts):
    rows = collect_sorted_by_id(
        documents(spark, texts).select("doc_id", model.identify("text"))
    )
    return [prediction[:2] for _, prediction in rows]


def expected_profile(normalized_text: str, dimensions: int) -> np.ndarray:
    def encode_letter(letter):
        code_point = 0 if letter == " " else ord(letter)
        seeds = [word << 21 | code_point for word in range(1, dimensions // 64 + 1)]
        bits = np.unpackbits(
            arrays.splitmix64(np.array(seeds, np.uint64)).view(np.uint8)
        )
        return 1 - 2 * bits.astype(int)

    profile = 0
    for (a, b, c), count in Counter(
        zip(normalized_text, normalized_text[1:], normalized_text[2:])
    ).items():
        trigram_vector = (
            np.roll(encode_letter(a), 128)
            * np.roll(encode_letter(b), 64)
            * encode_letter(c)
        )
        profile += (b != " ") * round(16 * (1 + math.log(count))) * trigram_vector
    return profile


@pytest.mark.parametrize("stretch", [1, 4, 100])
def test_profile_is_sum_of_products_of_rotated_letter_vectors(monkeypatch, stretch):
    expected = expected_profile(" abab é  ab ", 512)
    monkeypatch.setattr(language, "_LETTERS_AT_ONCE", stretch)
    trigrams = language._extract_weighted_trigrams(pa.array(["other", "AbaB É, ab"]))
    assert language._bundle(trigrams, 2, 512)[1].tolist() == expected.tolist()


def test_predictions_match_reference_cosine_similarity(spark, model):
    def compute_unit_profile(text):
        vector = expected_profile(
            " " + re.sub(r"[\W\d_]", " ", text.lower()) + " ", language.DIMENSIONS
        )
        return vector / np.linalg.norm(vector)

    prototypes = np.array(
        [compute_unit_profile(text) for text in TRAINING_TEXTS.values()]
    )
    assert model.prototypes == pytest.approx(prototypes, abs=1e-4)
    similarities = [
        prototypes @ compute_unit_profile(text) for text in HELD_OUT_TEXTS.values()
    ]
    expected = [
        (model.languages[scores.argmax()], pytest.approx(scores.max(), abs=1e-3))
        for scores in similarities
    ]
    assert predict_languages(spark, model, HELD_OUT_TEXTS.values()) == expected


def test_identifies_language_of_unseen_sentences(spark, model):
    assert model.languages == tuple(TRAINING_TEXTS)
    predictions = predict_languages(
        spark, model, [*HELD_OUT_TEXTS.values(), TRAINING_TEXTS["en"]]
    )
    assert [lang for lang, _ in predictions] == [*HELD_OUT_TEXTS, "en"]
    assert predictions[-1][1] == pytest.approx(1, abs=1e-3)


def test_fit_is_independent_of_partitioning(spark, model):
    assert (
        fit_languages(make_training_df(spark).repartition(5)).prototypes
        == model.prototypes
    ).all()


def test_handles_edge_case_texts_and_ties(spark, model):
    predictions = predict_languages(spark, model, EDGE_CASE_TEXTS)
    assert [
        n for n, prediction in enumerate(predictions) if prediction == ("und", 0.0)
    ] == [0, 1, 2, 4]
    assert (
        all(0 <= score <= 1 for _, score in predictions) and predictions[-1][0] == "en"
    )
    tied_model = fit_languages(
        make_df(spark, DOCUMENTS_SCHEMA, [(1, "same", "b"), (2, "same", "a")])
    )
    assert predict_languages(spark, tied_model, ["same"]) == [("a", 1.0)]
    assert_rows(filter_known_languages(documents(spark, ["same"]), tied_model), [])


def test_filters_out_unknown_languages(spark, model):
    known_rows = [(None, text, None, None) for text in HELD_OUT_TEXTS.values()] * 2
    unknown_rows = [(1, "孩子们在花园里玩耍"), (2, "Τα παιδιά παίζουν στον κήπο")]
    docs_df = make_df(
        spark, DOCUMENTS_SCHEMA, [*known_rows, *unknown_rows, (3, "1 2 3"), (4, None)]
    )
    result_df = filter_known_languages(docs_df.withColumn("score", lit(0)), model)
    assert_rows(result_df, [(*row, 0) for row in known_rows])
    assert get_executed_plan(result_df).count("ArrowEvalPython") == 1
    assert_rows(
        filter_known_languages(docs_df, model, wanted=["de"]), known_rows[:1] * 2
    )

    untrained_model = fit_languages(docs_df.limit(0))
    assert predict_languages(spark, untrained_model, ["text"]) == [("und", 0.0)]
    assert filter_known_languages(docs_df, untrained_model).count() == len(
        known_rows + unknown_rows
    )


def test_identifies_language_of_held_out_sample_documents(spark, data_dir, duck):
    labels = dict(
        duck.sql(
            "SELECT doc_id, lang FROM documents WHERE lang || text != ''"
        ).fetchall()
    )
    predictions = queries.identify_languages(spark, data_dir).collect()
    is_correct = [
        r.lang_pred == labels[r.doc_id]
        for r in predictions
        if r.held_out and r.doc_id in labels
    ]
    assert len(is_correct) > len(predictions) / 4 and sum(is_correct) >= 0.98 * len(
        is_correct
    )
