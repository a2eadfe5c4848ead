"""Tests for clause-level toxicity scoring. All insults and threats are synthetic test data."""

import math
import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import inline, lit

from graphlift.llm import clause_grammar, queries, toxicity
from graphlift.llm.clause_grammar import ATTACK, SYMBOLS
from graphlift.llm.toxicity import ToxicityModel, fit_toxicity
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    random_words,
)
from tests.support import assert_rows, make_df

LABELS_SCHEMA = "doc_id bigint, toxic int"
TOXIC_TEXTS = [
    "You are such an idiot.",
    "I will hurt you!",
    "You should die.",
    "That is not fair. You’re a moron.",
    'She said "leave it" and you, loser, went on.',
    "No, you idiot.",
    "Nobody cares, you moron.",
    "I said you are an idiot.",
    "You are so pathetic.",
    "Damn you.",
    "Just kill yourself.",
    "I'm going to find you and kill you.",
    "You are an 1d1ot.",
    "You looooser.",
    "Nobody likes you idiot",
    'He said "Go away." You are an idiot.',
    'He said "Go away.\nYou are an idiot.',
    "Du bist ein Idiot.",
    "Ich werde dich töten.",
    "Tu es un imbécile.",
    "Toi, espèce d'idiot.",
    "Je vais te tuer.",
    "Je te tuerai.",
    "Eres un idiota.",
    "Voy a matarte.",
    "Te voy a matar.",
]
NON_TOXIC_TEXTS = [
    "You are not an idiot.",
    "I will never hurt you.",
    'The witness said "you are an idiot" was shouted twice.',
    "The frost will kill the roses. You know that.",
    "Die Katze sieht die Maus.",
    "The Scumbria idiom is stupendous.",
    "You found a worthless coin in an ugly box.",
    "You are not useless.",
    "Take care, you might burn yourself.",
    "Don't hurt yourself.",
    "They said, you are an idiot.",
    "I was called an idiot.",
    "I don't think you're stupid.",
    "I don't hope you die.",
    'He said "Go away. You are an idiot."',
    "Du bist kein Idiot.",
    "Ich werde dich nicht töten.",
    "Er sagte: „Du bist ein Idiot.“",
    "Du sollst die Tür öffnen.",
    "Tu n'es pas un imbécile.",
    "Je ne vais pas te tuer.",
    "Il a dit « Va-t'en. Tu es un imbécile. »",
    "No eres idiota.",
    "No te voy a matar.",
    "Ella dijo que eres un idiota.",
]
GRAMMAR = clause_grammar.attack_grammar()
STAGES = clause_grammar.build_stages()


def score_texts(spark, model, texts):
    scores_df = documents(spark, texts).select("doc_id", model.assess("text")["score"])
    return [score for _, score in collect_sorted_by_id(scores_df)]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(SYMBOLS), max_size=20))
def test_composed_transducer_matches_sequential_stages(clause):
    symbols = list(clause)
    weights = [1.0] * len(clause)
    for stage in STAGES:
        state = 0
        for i, symbol in enumerate(symbols):
            state, symbols[i], factor = stage.arcs[state][symbol]
            weights[i] *= factor
    expected = {i: weights[i] for i, symbol in enumerate(symbols) if symbol == ATTACK}
    assert dict(GRAMMAR.attacks(clause)) == pytest.approx(expected)


def test_score_depends_on_clause_context(spark):
    scores = score_texts(spark, ToxicityModel(), TOXIC_TEXTS + NON_TOXIC_TEXTS)
    assert (
        min(scores[: len(TOXIC_TEXTS)]) > 0.7 and max(scores[len(TOXIC_TEXTS) :]) < 0.3
    )


def test_matched_clauses_are_returned_with_their_weights(spark):
    docs = documents(spark, ["Fine day. You idiot, idiot! What a stupid rule\nBye"])
    clauses = docs.select(inline(ToxicityModel().assess("text")["clauses"]))
    assert_rows(clauses, [("You idiot, idiot", 2.5), ("What a stupid rule", 1.0)])


def test_insults_are_learned_as_words_and_stems(spark):
    rng, texts = random.Random(0), []
    for doc_id in range(120):
        words = random_words(doc_id, 40, vocabulary=150)
        for position in rng.sample(range(40), 3 * (doc_id % 4 == 0)):
            words[position] = rng.choice(
                ["blarg", *(f"snerk{suffix}" for suffix in "abcdef")]
            )
        texts.append(" ".join(words))
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(120)]
    texts += ["a much copied rant in no bad words"] * 30
    labels += [(doc_id, 1) for doc_id in range(120, 150)]
    labels += [(0, 1), (1, 1), (None, 1), (2, None), (999, 1)]
    docs = documents(spark, texts).withColumns(
        dict.fromkeys(("label", "word", "toxic"), lit(1))
    )
    model = fit_toxicity(docs.union(docs), make_df(spark, LABELS_SCHEMA, labels))
    assert model.insults.keys() == {"blarg", "snerk*"}
    unseen = [
        "You snerkz.",
        "w1 blarg w2 snerky w3 blarg",
        "You are no blarg.",
        "w1 blargon w2",
    ]
    assert [score >= 0.7 for score in score_texts(spark, model, unseen)] == [
        True,
        True,
        False,
        False,
    ]


def test_learns_insult_found_only_in_near_duplicates(spark):
    originals = [
        " ".join(random_words(seed, 400, vocabulary=900)) for seed in range(40)
    ]
    texts = originals + [f"{text} blarg" for text in originals[:4]]
    labels = make_df(
        spark, LABELS_SCHEMA, [(n, int(n % 40 < 4)) for n in range(len(texts))]
    )
    assert "blarg" in fit_toxicity(documents(spark, texts), labels).insults


def test_scores_match_manually_weighted_clauses(spark):
    weights = {
        "w1 w2": 0,
        "what an idiot": 1,
        "you are a blarg": 2.5 * 0.5,
        "not an idiot": 0.04,
    }
    weights |= {
        "I will hurt you": 3.75,
        "she said you idiot": 0.2,
        "du bist kein Idiot": 0.1,
    }
    rng = random.Random(0)
    texts = [rng.choices(list(weights), k=rng.randrange(6)) for _ in range(100)]
    expected = []
    for clauses in texts:
        total = sum(map(weights.get, clauses))
        word_count = len(" ".join(clauses).split())
        margin = (
            -3 + 3 * math.log1p(total) + math.log1p(100 * total / (word_count + 50))
        )
        expected.append(1 / (1 + math.exp(-margin)))
    scores = score_texts(spark, ToxicityModel({"bla*": 0.5}), map(". ".join, texts))
    assert scores == pytest.approx(expected)


def test_term_selection_matches_naive_greedy_search():
    rng, rows = random.Random(0), []
    for doc_id in range(60):
        for word in rng.sample(range(12 if doc_id % 3 else 40), 4):
            row = {
                "doc_id": doc_id,
                "label": int(doc_id % 3 > 0),
                "word": word,
                "precision": 1.0,
            }
            rows += [row | {"term": term} for term in (f"{word:03}", f"{word // 4}*")]

    def score(terms):
        covered = {
            (r["doc_id"], r["label"], r["word"]) for r in rows if r["term"] in terms
        }
        counts = Counter(match[:2] for match in covered)
        return sum(
            (2 * label - 1) * math.log1p(count) for (_, label), count in counts.items()
        )

    selected, terms = [], sorted({row["term"] for row in rows})
    while (
        score(best := max(([*selected, term] for term in terms), key=score))
        >= score(selected) + 1
    ):
        selected = best
    assert (
        len(selected) > 2
        and list(toxicity._select_terms(pa.Table.from_pylist(rows))) == selected
    )


def test_learns_every_insult_in_large_vocabulary(spark):
    # Use single characters for the synthetic insults and other words because they have no stems.
    insults = [chr(0x4E00 + i) for i in range(2_100)]
    toxic = [f"{insult} {chr(0x6000 + i)}" for i, insult in enumerate(insults * 3)]
    texts = toxic + [" ".join(random_words(seed, 100)) for seed in range(500)]
    labels = make_df(
        spark, LABELS_SCHEMA, [(n, int(n < len(toxic))) for n in range(len(texts))]
    )
    assert fit_toxicity(documents(spark, texts), labels).insults.keys() == set(insults)


def test_learned_derogatory_word_matches_without_target(spark):
    models = ToxicityModel(), ToxicityModel({"worthless": 0.5})
    weights = [model.assess("text")["clauses"]["weight"] for model in models]
    assert_rows(
        documents(spark, ["Those worthless people"]).select(weights), [((), (0.5,))]
    )


@pytest.mark.parametrize("labels", [[], [(0, 0), (3, 0)], [(0, 1), (8, 1)]])
def test_missing_class_falls_back_to_default_model_and_scores_edge_cases(spark, labels):
    model = fit_toxicity(
        documents(spark, EDGE_CASE_TEXTS), make_df(spark, LABELS_SCHEMA, labels)
    )
    assert model == ToxicityModel()
    *benign_scores, toxic_score = score_texts(
        spark, model, [*EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[-1] + ". You stupid idiot"]
    )
    assert (
        len(set(benign_scores)) == 1
        and 0 < benign_scores[0] < 0.1
        and toxic_score > 0.7
    )


def test_empty_input_returns_no_scores(spark):
    model = fit_toxicity(documents(spark, []), make_df(spark, LABELS_SCHEMA, [(1, 1)]))
    assert score_texts(spark, model, []) == []


def test_held_out_sample_data_meets_precision_and_recall_thresholds(
    spark, data_dir, duck
):
    labels = dict(
        duck.sql("SELECT doc_id, toxic FROM labels WHERE toxic IN (0, 1)").fetchall()
    )
    result = queries.score_toxicity(spark, data_dir).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in result
    )
    pairs = [
        (labels[r.doc_id], r.predicted)
        for r in result
        if r.held_out and r.doc_id in labels
    ]
    true_pos = pairs.count((1, 1))
    assert (
        true_pos >= 0.8 * (true_pos + pairs.count((1, 0)))
        and pairs.count((0, 1)) <= 0.1 * true_pos
    )
