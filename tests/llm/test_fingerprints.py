"""Tests for I-Match fingerprints: lexicon construction and sensitivity to edits."""

import math
import re
from collections import defaultdict
from functools import reduce

import pytest
import xxhash
from pyspark.sql.functions import arrays_overlap, lit

from graphlift.llm.fingerprints import (
    build_lexicon,
    compare_edited_fingerprints,
    fingerprint,
    fingerprint_similarity,
    match_keys,
)
from graphlift.llm.frames import lead_in_range, partition_by_id_range
from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    get_executed_plan,
    random_words,
)
from tests.support import assert_rows, make_df, collect_rows, settings

CORPUS = [
    " ".join(["the", f"only{seed}", *random_words(seed, 120)]) for seed in range(300)
]


@pytest.fixture(scope="module")
def lexicon(spark):
    return build_lexicon(documents(spark, CORPUS), (math.log(10), math.log(200)))


def compute_fingerprints(spark, lexicon, texts):
    return [
        value
        for _, value in collect_sorted_by_id(
            fingerprint(documents(spark, texts), lexicon)
        )
    ]


def compare_text_pairs(spark, lexicon, left_texts, right_texts, metric):
    pairs = zip(
        compute_fingerprints(spark, lexicon, left_texts),
        compute_fingerprints(spark, lexicon, right_texts),
    )
    return [
        row[0]
        for row in collect_rows(
            make_df(spark, "a string, b string", pairs).select(metric)
        )
    ]


def test_lexicon_contains_only_terms_in_idf_range(lexicon):
    term_sets = [set(text.split()) for text in CORPUS]
    doc_frequencies = [
        sum(term in term_set for term_set in term_sets)
        for term in set().union(*term_sets)
    ]
    assert lexicon.count() == sum(2 <= frequency <= 30 for frequency in doc_frequencies)


def test_fingerprint_depends_only_on_set_of_lexicon_terms(spark, lexicon):
    words = random_words(0, 120)
    variants = [
        CORPUS[0],
        ", ".join(words[::-1] * 2).upper(),
        " ".join([*words, "the only7 unseen"]),
    ]
    *variant_fingerprints, truncated_fingerprint = compute_fingerprints(
        spark, lexicon, [*variants, " ".join(words[10:])]
    )
    assert (
        len(set(variant_fingerprints)) == 1
        and truncated_fingerprint not in variant_fingerprints
    )


def test_most_near_duplicates_share_a_key_and_unrelated_texts_do_not(spark, lexicon):
    shares_key = arrays_overlap(match_keys("a"), match_keys("b"))
    truncated = [text.rpartition(" ")[0] for text in CORPUS]
    assert sum(
        compare_text_pairs(spark, lexicon, CORPUS, truncated, shares_key)
    ) >= 0.7 * len(CORPUS)
    assert not any(compare_text_pairs(spark, lexicon, CORPUS, CORPUS[1:], shares_key))


def test_similarity_decreases_as_more_words_are_replaced(spark, lexicon):
    means = []
    for num_unchanged in (120, 110, 80, 0):
        edited = [
            " ".join(
                random_words(n, num_unchanged)
                + random_words(n + 900, 120 - num_unchanged)
            )
            for n in range(50)
        ]
        means.append(
            sum(
                compare_text_pairs(
                    spark,
                    lexicon,
                    CORPUS[:50],
                    edited,
                    fingerprint_similarity("a", "b"),
                )
            )
            / 50
        )
    assert 1 == means[0] > means[1] > means[2] > 0.15 and means[3] < 0.02


def test_heavily_duplicated_text_stays_similar_to_its_edits(spark, lexicon):
    duplicates = [CORPUS[0], CORPUS[0].upper()] * 75
    skewed_lexicon = build_lexicon(
        documents(spark, CORPUS + duplicates), (math.log(10), math.log(200))
    )
    edited = " ".join(random_words(0, 110) + random_words(900, 10))
    assert (
        compare_text_pairs(
            spark,
            skewed_lexicon,
            CORPUS[:1],
            [edited],
            fingerprint_similarity("a", "b"),
        )[0]
        > 0.5
    )
    assert_rows(skewed_lexicon, collect_rows(lexicon))


def test_hashes_match_reference_implementation(spark, lexicon):
    def hash_terms(terms):
        packed = (term.to_bytes(8, "little") for term in terms)
        return reduce(lambda seed, term: xxhash.xxh64_intdigest(term, seed), packed, 42)

    term_sets = [set(text.split()) for text in CORPUS]
    for words, actual in zip(
        term_sets[:20], compute_fingerprints(spark, lexicon, CORPUS[:20])
    ):
        lexicon_words = [
            word
            for word in words
            if 2 <= sum(word in term_set for term_set in term_sets) <= 30
        ]
        terms = sorted(
            xxhash.xxh64_intdigest(word.encode(), 42) >> 1 for word in lexicon_words
        )
        buckets = defaultdict(list)
        for term in terms:
            buckets[math.floor(-24 * math.log((term + 1) / 2**63))].append(term)
        bucket_hashes = [
            f"{bucket}:{hash_terms(bucket_terms) >> 40:X}"
            for bucket, bucket_terms in buckets.items()
        ]
        assert actual.split()[:1] + actual.split()[5:] == [
            f"w0:{hash_terms(terms):X}",
            *bucket_hashes,
        ]


def test_near_duplicates_with_only_high_frequency_shared_terms_stay_similar(spark):
    near_duplicates = [
        " ".join([*random_words(900, 200), f"own{n}"]) for n in range(60)
    ]
    skewed_lexicon = build_lexicon(
        documents(spark, CORPUS + near_duplicates), (math.log(10), math.log(200))
    )
    duplicate_score, unrelated_score = compare_text_pairs(
        spark,
        skewed_lexicon,
        near_duplicates[:2],
        [near_duplicates[2], CORPUS[0]],
        fingerprint_similarity("a", "b"),
    )
    assert duplicate_score > 0.8 and unrelated_score < 0.05


@pytest.mark.parametrize("ids", [[], [None], [None, 3, 3, None, *range(-99, 99, 2)]])
def test_compares_each_row_with_its_edit_and_next_row(spark, lexicon, ids):
    rows = sorted(
        zip(ids, CORPUS), key=lambda row: (row[0] is None, -(row[0] or 0), row[1])
    )
    partitioned_df = partition_by_id_range(
        make_df(spark, DOCUMENTS_SCHEMA, rows[::-1]), task_bytes=5_000
    )
    result_df = compare_edited_fingerprints(
        partitioned_df.withColumn("edited", lead_in_range("text")), lexicon
    )
    fingerprints = compute_fingerprints(spark, lexicon, [text for _, text in rows])
    expected = [
        (doc_id, *pair, True)
        for (doc_id, _), *pair in zip(
            rows, fingerprints, fingerprints[1:] + fingerprints[:1]
        )
    ]
    columns = "doc_id", "fingerprint", "edited_fingerprint", "near_edited = near_next"
    assert_rows(result_df.selectExpr(*columns), expected)


def test_handles_edge_case_rows(spark, lexicon):
    fingerprints = compute_fingerprints(spark, lexicon, EDGE_CASE_TEXTS)
    assert (
        fingerprints[0] == fingerprints[1] == fingerprints[2]
        and len(set(fingerprints)) == len(EDGE_CASE_TEXTS) - 2
    )
    rows = [(None, "x"), (None, None), (1, "x"), (1, "x")]
    docs_df = make_df(spark, DOCUMENTS_SCHEMA, rows).withColumns(
        dict.fromkeys(("term", "words"), lit(0))
    )
    expected = [
        (None, 0, fingerprints[3]),
        (None, 0, fingerprints[0]),
        (1, 0, fingerprints[3]),
    ]
    assert_rows(fingerprint(docs_df, lexicon, ["doc_id", "term"]), expected)
    assert_rows(fingerprint(docs_df.limit(0), build_lexicon(docs_df.limit(0))), [])


def test_lexicon_too_large_to_broadcast_gives_same_fingerprints(spark):
    docs_df = documents(spark, CORPUS)
    expected = collect_rows(fingerprint(docs_df, build_lexicon(docs_df)))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffled_df = fingerprint(docs_df, build_lexicon(docs_df, broadcast_rows=10))
        assert not re.search(
            "Broadcast|Python|Arrow|Pandas", get_executed_plan(shuffled_df)
        )
        assert_rows(shuffled_df, expected)
