"""Build the store's IRI dictionary and use it to encode and decode statements."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    map_from_arrays,
    pmod,
    row_number,
    try_element_at,
    xxhash64,
)

from graphlift.operators.frames import constant_array, broadcast_if_small
from graphlift.operators.history import visible

URIS_SCHEMA = "id bigint, uri string"

# New IRIs are hashed into this many buckets, each of which assigns ids independently.
ID_STRIDE = 1 << 16
# Maximum number of predicates and graphs in a map literal, which Spark searches linearly.
MAX_MAP_LITERAL_TERMS = 128


def build_new_entries(uris: DataFrame, candidates: DataFrame, max_id: int) -> DataFrame:
    """Build a dictionary row, with an id above ``max_id``, per candidate ``uri`` not in ``uris``.

    Hash bucket ``n`` assigns every ``ID_STRIDE``-th id starting at offset ``n``. Tasks need no
    coordination, retries produce the same ids, and a large batch leaves few gaps.
    """
    new_uris = candidates.select("uri").distinct().join(uris, "uri", "left_anti")
    bucket = pmod(xxhash64("uri"), lit(ID_STRIDE))
    row_index = (
        row_number().over(Window.partitionBy(bucket).orderBy("uri")).cast("bigint") - 1
    )
    return new_uris.select(
        (row_index * ID_STRIDE + bucket + max_id + 1).alias("id"), "uri"
    )


def encode(statements: DataFrame, uris: DataFrame) -> DataFrame:
    """Replace IRIs with ids, and ``graph_name`` with ``graph_id``.

    The added ``known`` column is true if all of the row's IRIs are in the dictionary.
    """
    flagged = statements.withColumn("known", lit(True))
    lookup = uris.select("uri", "id")
    # Encode predicates and graphs first so the large joins shuffle compact ids instead of IRIs.
    partially_encoded = _translate_vocabulary(flagged, lookup, "graph_name", statements)
    encoded = _translate_nodes(partially_encoded, lookup).select(
        *statements.columns, "known"
    )
    return encoded.withColumnRenamed("graph_name", "graph_id")


def decode(
    statements: DataFrame, uris: DataFrame, log: DataFrame | None = None
) -> DataFrame:
    """Replace ids with IRIs, reversing :func:`encode`.

    If the statements are derived from a ``log``, pass it to avoid recomputing them just to list
    their predicates and graphs.
    """
    term_source = statements if log is None else log
    flagged = statements.withColumn("known", lit(True))
    lookup = uris.select("id", "uri")
    decoded = _translate_vocabulary(
        _translate_nodes(flagged, lookup), lookup, "graph_id", term_source
    )
    return decoded.select(*statements.columns, "known").withColumnRenamed(
        "graph_id", "graph_name"
    )


def decode_snapshot(
    log: DataFrame, uris: DataFrame, as_of: int | None = None
) -> DataFrame:
    """Decode the visible statements, dropping any with an id missing from the dictionary."""
    return decode(visible(log, as_of), uris, log).filter("known").drop("known")


def _apply_translation(joined: DataFrame, column: str) -> DataFrame:
    translation = col("translation")
    is_known = col("known") & translation.isNotNull()
    return joined.withColumns({column: translation, "known": is_known}).drop(
        "translation"
    )


def _translate_nodes(statements: DataFrame, lookup: DataFrame) -> DataFrame:
    """Look up subjects and objects. Rows with a null object skip the object join."""

    def translate_column(df: DataFrame, column: str) -> DataFrame:
        return _apply_translation(
            df.join(lookup.toDF(column, "translation"), column, "left"), column
        )

    has_object = col("obj").isNotNull()
    with_objects = translate_column(statements.filter(has_object), "obj").unionByName(
        statements.filter(~has_object).drop("obj"), allowMissingColumns=True
    )
    return translate_column(with_objects, "sub")


def _translate_vocabulary(
    statements: DataFrame, lookup: DataFrame, graph_col: str, term_source: DataFrame
) -> DataFrame:
    """Look up predicates and graphs.

    Both columns have low cardinality and heavy skew, so shuffling by either would put most rows in
    one task. Their dictionary entries are therefore fetched eagerly and, if small enough, applied
    as a map literal or a broadcast join.
    """
    terms = term_source.select(explode(array("pred", graph_col)).alias("term"))
    map_literal = _build_map_literal(lookup.toDF("term", "translation"), terms)
    for column in ("pred", graph_col):
        if map_literal is None:
            used_terms = term_source.select(column).distinct()
            entries = lookup.toDF(column, "translation").join(
                used_terms, column, "left_semi"
            )
            joined = statements.join(broadcast_if_small(entries), column, "left")
        else:
            joined = statements.withColumn(
                "translation", try_element_at(map_literal, col(column))
            )
        statements = _apply_translation(joined, column)
    return statements


def _build_map_literal(lookup: DataFrame, terms: DataFrame) -> Column | None:
    """Build a map literal from each ``term`` in use to its ``translation``.

    Return None if there are too many terms or a term has more than one entry.
    """
    used_terms = [
        term
        for (term,) in terms.dropna()
        .distinct()
        .limit(MAX_MAP_LITERAL_TERMS + 1)
        .collect()
    ]
    if len(used_terms) > MAX_MAP_LITERAL_TERMS:
        return None
    entries = lookup.filter(col("term").isin(used_terms)).collect()
    if len(dict(entries)) < len(entries):
        return None
    key_value_arrays = (
        constant_array(
            [entry[field.name] for entry in entries], field.dataType.simpleString()
        )
        for field in lookup.schema
    )
    return map_from_arrays(*key_value_arrays)
