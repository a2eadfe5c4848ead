"""I-Match document fingerprints, implemented with native Spark expressions only.

A document is reduced to its distinct terms from a lexicon of terms that are neither common nor rare
in the corpus. These are sorted and hashed. Changing a single term changes that hash, so the process
is repeated for randomised subsets of the lexicon:

- a few wide subsets, each with two thirds of the terms. Near-duplicates match on at least one.
- many narrow subsets of decreasing size. The fraction on which two documents match measures their
  similarity, and at any document length some subsets contain only a few of their terms.

A fingerprint lists ``<subset>:<hash>`` for each subset in which the document has terms.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    exists,
    explode_outer,
    first,
    floor,
    format_string,
    get,
    inline,
    isnull,
    length,
    lit,
    log,
    lower,
    max_by,
    posexplode_outer,
    sequence,
    sha2,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from graphlift.llm.frames import lead_in_range, materialize_lookup_table, run_starts
from graphlift.storage.scratch import ScratchTable

# Keep terms that occur in at most 1 in 10 and at least 1 in 20,000 distinct documents.
IDF_BAND = (math.log(10), math.log(20_000))
WIDE_SUBSETS = 4
BROADCAST_ROWS = 1_000_000

# Narrow subset n holds about exp(-n / 24) / 24 of the lexicon.
_NARROW_DECAY = 24
_TERM_RANGE = float(1 << 63)
_NO_TERMS = "w0:"


def build_lexicon(
    docs: DataFrame,
    idf_band: tuple[float, float] = IDF_BAND,
    broadcast_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Return the hashed terms of ``text`` whose inverse document frequency is within ``idf_band``.

    IDF is ``ln(texts / texts with the term)``. Terms are lowercased runs of letters, marks and
    digits. Texts with the same term set count once, so duplicates do not inflate document
    frequency. Null text is treated as empty. A lexicon of up to ``broadcast_rows`` terms is
    broadcast, and a larger one is shuffled. Empty input gives an empty lexicon.
    """
    term_set_hash = xxhash64(_sorted_hashes("words"))
    tokenized = docs.select(_extract_terms("text").alias("words")).withColumn(
        "whole", term_set_hash
    )
    table = ScratchTable()
    term_set_counts = table.save(
        tokenized.groupBy("whole").count(), distinct=count(lit(1))
    )
    duplicates = materialize_lookup_table(
        term_set_counts.filter(col("count") > 1), broadcast_rows
    )
    # Weight each of n duplicates by 1/n to avoid shuffling all terms for deduplication.
    weight = (1 / coalesce("count", lit(1))).alias("share")
    word = explode_outer("words").alias("word")
    terms = (
        tokenized.join(duplicates, "whole", "left")
        .select(weight, word)
        .dropna(subset="word")
    )
    doc_count = F.round(F.sum("share")).alias("count")
    frequencies = terms.groupBy(_hash_term("word").alias("term")).agg(doc_count)
    idf = log(lit(table.metrics["distinct"]) / col("count"))
    return materialize_lookup_table(
        frequencies.filter(idf.between(*idf_band)).select("term"), broadcast_rows
    )


def fingerprint(
    docs: DataFrame, lexicon: DataFrame, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keys`` of each row and the ``fingerprint`` of its full ``text``.

    Texts with the same terms have the same fingerprint. A text with no lexicon terms, such as one
    in a large near-duplicate cluster, falls back to subsets of all its own terms. Texts without
    terms, including nulls, match only each other. Rows with the same keys and terms are
    deduplicated, null keys are kept, other columns are ignored, and empty input gives empty output.
    A task holds all words of its longest text in memory.
    """
    key_aliases = [f"key_{i}" for i in range(len(keys))]
    is_first = zeroifnull("place") == 0
    tokenized = docs.select(*keys, _sorted_hashes(_extract_terms("text"))).toDF(
        *key_aliases, "own"
    )
    words = tokenized.withColumn("whole", xxhash64("own")).select(
        "*", posexplode_outer("own").alias("place", "word")
    )
    # Always keep a text's first word so no text is dropped. That row carries the full term list.
    with_fallback = words.withColumn("own", when(is_first, col("own")))
    joined = with_fallback.join(lexicon, col("word") == col("term"), "left")
    matched = joined.filter(col("term").isNotNull() | is_first)
    lexicon_terms = sort_array(collect_set("term"))
    terms = when(count("term") > 0, lexicon_terms).otherwise(
        first("own", ignorenulls=True)
    )
    doc_terms = matched.groupBy(*key_aliases, "whole").agg(terms.alias("terms"))
    with_subsets = doc_terms.withColumn("subsets", transform("terms", _narrow_subset))
    with_subsets = with_subsets.withColumn("starts", run_starts(col("subsets")))
    signatures = array_join(concat(_wide_signatures(), _narrow_signatures()), " ")
    fingerprint_col = when(size("terms") > 0, signatures).otherwise(_NO_TERMS)
    return with_subsets.select(*key_aliases, fingerprint_col).toDF(*keys, "fingerprint")


def compare_edited_fingerprints(
    partitioned_docs: DataFrame, lexicon: DataFrame
) -> DataFrame:
    """Compare each text's fingerprint to its ``edited`` version's and, as a baseline, the next row's.

    Expects rows from :func:`~graphlift.llm.frames.partition_by_id_range` and adds no shuffle.
    Returns ``doc_id``, ``n_chars``, ``edited_sha256``, both fingerprints, their
    :func:`fingerprint_similarity` as ``near_edited``, and the similarity to the next row as
    ``near_next``. Null text is treated as empty, and rows with null or duplicate ids are kept.
    """
    text, edited = (
        coalesce(name, lit("")).alias("text") for name in ("text", "edited")
    )
    versions = array(
        struct(lit(None).cast("binary").alias("digest"), text),
        struct(unhex(sha2(edited, 256)).alias("digest"), edited),
    )
    keys = ["range", "place", "guest", "doc_id", "n_chars"]
    with_length = partitioned_docs.withColumn("n_chars", length(text).cast("long"))
    fingerprints = fingerprint(
        with_length.select(*keys, inline(versions)), lexicon, [*keys, "digest"]
    )
    paired = fingerprints.groupBy(*keys).agg(
        lower(F.hex(F.max("digest"))).alias("edited_sha256"),
        F.max(when(isnull("digest"), col("fingerprint"))).alias("fingerprint"),
        max_by("fingerprint", "digest").alias("edited_fingerprint"),
    )
    similarities = paired.withColumns(
        {
            "near_edited": fingerprint_similarity("fingerprint", "edited_fingerprint"),
            "near_next": fingerprint_similarity(
                "fingerprint", lead_in_range("fingerprint")
            ),
        }
    )
    return similarities.filter(~col("guest")).drop("range", "place", "guest")


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the Dice coefficient (0 to 1) of two fingerprints' hashes; null if either is null."""
    left_hashes = split(left, " ")
    right_hashes = split(right, " ")
    return (
        2
        * size(array_intersect(left_hashes, right_hashes))
        / (size(left_hashes) + size(right_hashes))
    )


def match_keys(fingerprints: Column | str) -> Column:
    """Return the full-lexicon and wide-subset hashes. Near-duplicates share at least one."""
    return F.filter(split(fingerprints, " "), lambda entry: entry.startswith("w"))


def _extract_terms(text: str) -> Column:
    words = split(lower(coalesce(text, lit(""))), r"[^\p{L}\p{M}\p{N}]+")
    return array_remove(array_distinct(words), "")


def _hash_term(word: Column | str) -> Column:
    return shiftrightunsigned(xxhash64(word), 1)


def _sorted_hashes(words: Column | str) -> Column:
    return sort_array(transform(words, _hash_term))


def _wide_signatures() -> Column:
    """Compute the signature of each wide subset. Subset 0 is the full lexicon."""

    def build_signature(subset_id: Column) -> Column:
        def in_subset(term: Column) -> Column:
            return (subset_id == 0) | (F.hash(term, subset_id) % 3 != 0)

        digest = F.hex(xxhash64(F.filter("terms", in_subset)))
        return when(
            exists("terms", in_subset), format_string("w%d:%s", subset_id, digest)
        )

    return transform(sequence(lit(0), lit(WIDE_SUBSETS)), build_signature)


def _narrow_subset(term: Column) -> Column:
    """Return a term's narrow subset. Each is a hash range, so its terms are adjacent when sorted."""
    return floor(-_NARROW_DECAY * log((term + 1.0) / _TERM_RANGE))


def _narrow_signatures() -> Column:
    def build_signature(start: Column, run_idx: Column) -> Column:
        stop = coalesce(get("starts", run_idx + 1), size("terms"))
        digest = shiftrightunsigned(
            xxhash64(F.slice("terms", start + 1, stop - start)), 40
        )
        return concat(get("subsets", start), lit(":"), F.hex(digest))

    return transform("starts", build_signature)
