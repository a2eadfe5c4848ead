"""Calls on the quad store: checking them, and giving their values a type.

A call names its IRIs as text and holds its value, of whatever kind, in the string ``val``. A change
is a checked call: the columns of a log row, with its IRIs still as text.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, length, lit, when
from pyspark.sql.types import StringType

from graphlift.functions.literals import datatype_of, parse_integer, parse_timestamp
from graphlift.model import Database
from graphlift.operators.frames import join_skewed
from graphlift.operators.history import KIND_COLUMNS
from graphlift.operators.lift import lift_database
from graphlift.vocabulary import XSD_DATETIME, XSD_INTEGER, XSD_STRING, column_property

CALL_SCHEMA = """
    change_id bigint, op string, kind string, sub string, pred string, val string, lang string,
    graph_name string, version_no int, sent_at timestamp_ntz
"""

DEFAULT_LANGUAGE = "en"
MAX_LANGUAGE_LENGTH = 7

_KIND_OF_DATATYPE = {XSD_INTEGER: "int", XSD_DATETIME: "date", XSD_STRING: "text"}


def with_reason(calls: DataFrame) -> DataFrame:
    """Add the first ``reason`` why the store cannot take a call; null if it is well-formed."""
    kind, value = col("kind"), col("val")

    def fails(test: Column) -> Column:
        return ~test.eqNullSafe(True)

    lacks_term = lit(False)
    for name in ("sub", "pred", "val", "graph_name", "version_no"):
        lacks_term |= col(name).isNull()
    reason = (
        when(fails(col("op").isin("insert", "delete")), "bad_op")
        .when(fails(kind.isin(*KIND_COLUMNS)), "bad_kind")
        .when(lacks_term, "null_term")
        .when(
            (kind == "text") & fails(length("lang") <= MAX_LANGUAGE_LENGTH), "bad_lang"
        )
        .when((kind == "int") & parse_integer(value).isNull(), "bad_int")
        .when((kind == "date") & parse_timestamp(value).isNull(), "bad_date")
    )
    return calls.withColumn("reason", reason)


def to_changes(checked: DataFrame, *keep: str) -> DataFrame:
    """The changes that the calls without a ``reason`` ask for, beside the columns ``keep``."""
    kind, value = col("kind"), col("val")
    return checked.filter(col("reason").isNull()).select(
        *keep,
        "sub",
        "pred",
        "kind",
        when(kind == "uri", value).alias("obj"),
        when(kind.isin("text", "literal"), value).alias("val_text"),
        when(kind == "int", value.try_cast("bigint")).alias("val_int"),
        when(kind == "date", value.try_cast("timestamp_ntz")).alias("val_ts"),
        when(kind == "text", col("lang")).alias("lang"),
        "graph_name",
        "version_no",
        (col("op") == "insert").alias("added"),
    )


def iris_of(changes: DataFrame, *keep: str) -> DataFrame:
    """Each ``uri`` that a change names, with the change's ``added`` and the columns ``keep``."""
    terms = explode(array("sub", "pred", "obj", "graph_name")).alias("uri")
    return changes.select(terms, "added", *keep).dropna(subset="uri")


def inserted_iris(calls: DataFrame) -> DataFrame:
    """The IRIs that inserts name, whether or not those are well-formed."""
    inserts = calls.filter(col("op") == "insert")
    target = when(col("kind") == "uri", col("val"))
    return iris_of(inserts.withColumns({"obj": target, "added": lit(True)}))


def without_premature_deletes(changes: DataFrame, new_iris: DataFrame) -> DataFrame:
    """Leave out each delete that comes before the insert which introduces one of its IRIs.

    That is the only way in which the order of ``change_id`` matters, so the rest of a batch can be
    applied all at once.
    """
    added = col("added")
    introductions = (
        iris_of(changes.filter(added), "change_id")
        .groupBy("uri")
        .agg(F.min("change_id").alias("introduced_by"))
        .join(new_iris, "uri", "left_semi")
    )
    premature = (
        join_skewed(iris_of(changes.filter(~added), "change_id"), introductions, "uri")
        .filter(col("change_id") < col("introduced_by"))
        .select("change_id")
        .distinct()
    )
    timely_deletes = join_skewed(
        changes.filter(~added), premature, "change_id", "left_anti"
    )
    return changes.filter(added).unionByName(timely_deletes)


def inserts_for_triples(
    triples: DataFrame, version: int, untyped_properties: Collection[str] = ()
) -> DataFrame:
    """An insert for each triple with a ``graph_name``, of the kind that its datatype calls for.

    The values of ``untyped_properties`` are plain literals whatever their datatype.
    """
    datatype = col("datatype")
    kind = when(datatype.isNull(), "uri").when(
        col("p").isin(*untyped_properties), "literal"
    )
    for name, routed in _KIND_OF_DATATYPE.items():
        kind = kind.when(datatype == name, routed)
    return triples.select(
        lit("insert").alias("op"),
        kind.otherwise("literal").alias("kind"),
        col("s").alias("sub"),
        col("p").alias("pred"),
        col("o").alias("val"),
        coalesce("lang", lit(DEFAULT_LANGUAGE)).alias("lang"),
        "graph_name",
        lit(version).alias("version_no"),
    )


def inserts_for_database(
    database: Database, graph_name: str, version: int, sparse: bool = False
) -> DataFrame:
    """An insert for each triple of a database. Lists and binary are not text in any language."""
    untyped = [
        column_property(table.name, name)
        for table in database
        for name, data_type in table.types.items()
        if datatype_of(data_type) == XSD_STRING
        and not isinstance(data_type, StringType)
    ]
    triples = lift_database(database, sparse).withColumn("graph_name", lit(graph_name))
    return inserts_for_triples(triples, version, untyped)
