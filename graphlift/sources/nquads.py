"""Serialize quad store statements as N-Quads lines."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit, replace, when

from graphlift.functions.literals import format_timestamp
from graphlift.functions.terms import format_iri, format_literal
from graphlift.vocabulary import XSD_DATETIME, XSD_INTEGER


def quad_line(namespaces: Mapping[str, str]) -> Column:
    """Format a decoded statement as an N-Quads line; null for a missing term or unknown kind."""

    def format_iri_column(column: str) -> Column:
        return format_iri(col(column), namespaces)

    def format_typed_literal(text: Column, datatype: str) -> Column:
        return format_literal(
            text, concat(lit("^^"), format_iri(lit(datatype), namespaces))
        )

    kind = col("kind")
    language_tag = when(kind == "text", concat(lit("@"), "lang"))
    object_term = (
        when(kind == "uri", format_iri_column("obj"))
        .when(
            kind.isin("text", "literal"), format_literal(col("val_text"), language_tag)
        )
        .when(
            kind == "int",
            format_typed_literal(col("val_int").cast("string"), XSD_INTEGER),
        )
        .when(
            kind == "date",
            format_typed_literal(format_timestamp(col("val_ts")), XSD_DATETIME),
        )
    )
    space = lit(" ")
    terms = (
        format_iri_column("sub"),
        format_iri_column("pred"),
        object_term,
        format_iri_column("graph_name"),
    )
    return concat(*(part for term in terms for part in (term, space)), lit("."))


def on_one_line(line: Column) -> Column:
    """Escape line breaks so that a malformed IRI cannot split a statement across lines."""
    return replace(replace(line, lit("\n"), lit(r"\u000A")), lit("\r"), lit(r"\u000D"))
