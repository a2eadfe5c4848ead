"""Tests for locating license notice spans in documents. All texts are synthetic."""

from itertools import combinations_with_replacement

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from graphlift.llm import license_spans
from graphlift.llm.license_notices import Notice
from graphlift.llm.license_spans import locate_notices
from graphlift.llm.licenses import ScanConfig
from tests.llm.texts import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, documents, random_words
from tests.support import assert_rows, make_df

SCANNER = ScanConfig(
    [Notice("free", "you may copy and share this text as you see fit")], stride=16
)
WRAPPED_NOTICE = "You MAY copy\n * and share this text, as you see fit"
SPAN_COLUMNS = ("doc_id", "label", "start", "end", "containment", "notice")


@given(st.lists(st.sampled_from("abc--"), max_size=14))
def test_finds_earliest_minimum_covering_window(tokens):
    occurrences = [
        occurrence for occurrence in enumerate([*tokens, "a"]) if occurrence[1] != "-"
    ]
    covering_windows = [
        (last - first, first, last)
        for (first, _), (last, _) in combinations_with_replacement(occurrences, 2)
        if {token for offset, token in occurrences if first <= offset <= last}
        == {token for _, token in occurrences}
    ]
    assert (
        license_spans._find_min_covering_window(occurrences)
        == min(covering_windows)[1:]
    )


def test_extracts_each_notice_once_regardless_of_block_boundaries(spark):
    texts, expected = [], []
    for shift in range(40):
        prefix = " ".join(["İ📦", *random_words(shift, shift), "/*"])
        gap = " ".join(random_words(0, 70))
        texts.append(f"{prefix}{WRAPPED_NOTICE}. {gap} {WRAPPED_NOTICE}")
        for start in (len(prefix), len(texts[-1]) - len(WRAPPED_NOTICE)):
            expected.append(
                (shift, "free", start, start + len(WRAPPED_NOTICE), 1.0, WRAPPED_NOTICE)
            )
    assert_rows(
        locate_notices(documents(spark, texts), SCANNER).select(*SPAN_COLUMNS), expected
    )


def test_handles_edge_case_rows(spark):
    truncated_notice = WRAPPED_NOTICE.removesuffix(" fit")
    long_text = EDGE_CASE_TEXTS[-1]
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(None, truncated_notice)] * 2,
        (1, long_text + WRAPPED_NOTICE),
    ]
    docs_df = make_df(spark, DOCUMENTS_SCHEMA, rows).withColumns(
        dict.fromkeys(("digest", "start"), lit(1))
    )
    expected = [(None, "free", 0, len(truncated_notice), 0.9, truncated_notice)] * 2
    expected.append(
        (
            1,
            "free",
            len(long_text),
            len(long_text + WRAPPED_NOTICE),
            1.0,
            WRAPPED_NOTICE,
        )
    )
    assert_rows(locate_notices(docs_df, SCANNER).select(*SPAN_COLUMNS), expected)
    assert_rows(locate_notices(docs_df.limit(0)), [])
