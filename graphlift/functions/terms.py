"""Format and parse RDF terms in N-Triples, N-Quads and Turtle syntax."""

import re
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    col,
    concat,
    decode,
    explode,
    format_string,
    length,
    lit,
    lpad,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    split,
    substr,
    substring,
    substring_index,
    transform,
    translate,
    unhex,
    when,
)

from graphlift.functions.iris import Namespaces, expand_prefix, replace_prefix
from graphlift.functions.literals import is_full_match
from graphlift.vocabulary import XSD_STRING

# Terminals of the W3C N-Triples 1.1 grammar. Quantifiers are possessive, since the JVM would
# otherwise use a stack frame per character of a long literal.
_UCHAR = r"\\u[0-9A-Fa-f]{4}|\\U[0-9A-Fa-f]{8}"
_NOT_IN_IRI = r"\x00-\x20<>\"{}|^`\\"
_NAME_START = (
    r"A-Za-z0-9_:\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u02FF\u0370-\u037D\u037F-\u1FFF\u200C\u200D"
    r"\u2070-\u218F\u2C00-\u2FEF\u3001-\uD7FF\uF900-\uFDCF\uFDF0-\uFFFD\x{10000}-\x{EFFFF}"
)
_NAME_CHAR = _NAME_START + r"\-\u00B7\u0300-\u036F\u203F\u2040"
IRI_REF = rf"<(?:[^{_NOT_IN_IRI}]++|{_UCHAR})*+>"
BLANK_NODE = rf"_:[{_NAME_START}](?:\.*+[{_NAME_CHAR}]++)*+"
QUOTED_TEXT = rf"\"(?:[^\"\\\n\r]++|\\[tbnrf\"'\\]|{_UCHAR})*+\""
LANGUAGE_TAG = r"@[a-zA-Z]++(?:-[a-zA-Z0-9]++)*+"

# Local names that every Turtle parser accepts without escapes.
PLAIN_LOCAL_NAME = r"(?![.-])(?:[A-Za-z0-9_.-]++|%[0-9A-Fa-f]{2})*+(?<!\.)"

_ESCAPE_SEQUENCES = (
    ("\\", r"\\"),
    ('"', r"\""),
    ("\n", r"\n"),
    ("\r", r"\r"),
    ("\t", r"\t"),
)
_SURROGATE_PAIR = r"\\u[dD][89abAB][0-9A-Fa-f]{2}\\u[dD][c-fC-F][0-9A-Fa-f]{2}"
_UNICODE_SCALAR = r"(?i)(?!0000D[89A-F])(?:000[0-9A-F]|0010)[0-9A-F]{4}"


def escape_text(text: Column) -> Column:
    """Escape backslash, double quote, LF, CR and tab, so that a literal stays on one line."""
    for character, escape in _ESCAPE_SEQUENCES:
        text = replace(text, lit(character), lit(escape))
    return text


def undo_escapes(text: Column) -> Column:
    """Reverse :func:`escape_text`. The text must contain no other escape sequences."""
    # Use a placeholder for escaped backslashes until the last step, so they cannot combine with
    # the next character into a new escape sequence.
    backslash, *other_escapes = _ESCAPE_SEQUENCES
    unescaped = text
    for character, escape in (
        (r"\_", backslash[1]),
        *other_escapes,
        (backslash[0], r"\_"),
    ):
        unescaped = replace(unescaped, lit(escape), lit(character))
    return when(text.contains("\\"), unescaped).otherwise(text)


def unescape_text(text: Column) -> Column:
    """Decode all N-Triples escape sequences in one pass. Invalid code points become U+FFFD."""
    pattern = rf"[^\\]++|{_SURROGATE_PAIR}|{_UCHAR}|\\."
    decoded = transform(regexp_extract_all(text, lit(pattern), 0), _resolve_escape)
    return when(text.contains("\\"), array_join(decoded, "")).otherwise(text)


def _resolve_escape(piece: Column) -> Column:
    code_point = lpad(substring(piece, 3, 8), 8, "0")
    # The decoder strips one leading byte order mark, so prepend one to preserve an escaped U+FEFF.
    utf32 = unhex(concat(lit("0000FEFF"), code_point))
    return (
        when(~piece.startswith("\\"), piece)
        .when(
            length(piece) == 2, translate(substring(piece, 2, 1), "tbnrf", "\t\b\n\r\f")
        )
        .when(
            length(piece) == 12, decode(unhex(translate(piece, "\\u", "")), "UTF-16BE")
        )
        .when(is_full_match(code_point, _UNICODE_SCALAR), decode(utf32, "UTF-32"))
        .otherwise("\ufffd")
    )


def format_iri(iri: Column, namespaces: Namespaces) -> Column:
    """Expand an IRI and wrap it in angle brackets. An empty IRI becomes ``owl:Nothing``."""
    non_empty_iri = when(iri == "", "owl:Nothing").otherwise(iri)
    return concat(lit("<"), expand_prefix(non_empty_iri, namespaces), lit(">"))


def format_turtle_iri(iri: Column, namespaces: Namespaces) -> Column:
    """Format an IRI as a prefixed name if valid in Turtle, otherwise as an escaped full IRI."""
    absolute = expand_prefix(iri, namespaces)
    escaped = array_join(transform(split(absolute, ""), _escape_iri_character), "")
    full_iri = when(iri.rlike(f"[{_NOT_IN_IRI}]"), escaped).otherwise(absolute)
    bracketed = concat(lit("<"), full_iri, lit(">"))
    return when(is_valid_prefixed_name(iri, namespaces), iri).otherwise(bracketed)


def is_valid_prefixed_name(iri: Column, namespaces: Namespaces) -> Column:
    """Check whether an IRI is a valid Turtle prefixed name in one of the given namespaces."""
    prefix_pattern = "|".join(map(re.escape, namespaces))
    return is_full_match(iri, f"(?!:)(?:{prefix_pattern}):{PLAIN_LOCAL_NAME}")


def _escape_iri_character(character: Column) -> Column:
    escape = format_string("\\u%04X", F.ascii(character))
    return when(character.rlike(f"[{_NOT_IN_IRI}]"), escape).otherwise(character)


def format_literal(text: Column, suffix: Column) -> Column:
    """Escape and quote the text, then append ``suffix`` (language tag or datatype) if not null."""
    return concat(lit('"'), escape_text(text), lit('"'), coalesce(suffix, lit("")))


def format_object(iri_formatter: Callable[[Column], Column]) -> Column:
    """Format ``o``, ``datatype`` and ``lang`` as one term, using ``iri_formatter`` for IRIs."""
    datatype = col("datatype")
    suffix = coalesce(
        concat(lit("@"), "lang"), concat(lit("^^"), iri_formatter(datatype))
    )
    literal = format_literal(col("o"), suffix)
    return when(datatype.isNull(), iri_formatter(col("o"))).otherwise(literal)


def parse_iri(term: Column, otherwise: Column | None = None) -> Column:
    """Parse an IRI in angle brackets. For other terms, return ``otherwise`` (default: the term)."""
    escaped_iri = btrim(term, lit("<>"))
    fallback = term if otherwise is None else otherwise
    return when(term.startswith("<"), unescape_text(escaped_iri)).otherwise(fallback)


def parse_object(
    term: Column,
    iri_parser: Callable[[Column], Column],
    unescape: Callable[[Column], Column] = unescape_text,
) -> list[Column]:
    """Parse an object term into ``o``, ``datatype`` and ``lang``, using ``iri_parser`` for IRIs.

    Literals without an explicit datatype default to ``xsd:string``, even if language-tagged.
    """
    is_literal = term.startswith('"')
    suffix = substring_index(term, '"', -1)
    text = substr(term, lit(2), length(term) - length(suffix) - 2)
    datatype = when(suffix.startswith("^^"), iri_parser(substr(suffix, lit(3))))
    return [
        when(is_literal, unescape(text)).otherwise(iri_parser(term)).alias("o"),
        when(is_literal, datatype.otherwise(XSD_STRING)).alias("datatype"),
        when(is_literal & suffix.startswith("@"), substr(suffix, lit(2))).alias("lang"),
    ]


def read_written_iri(term: Column, namespaces: Mapping[str, str]) -> Column:
    """Parse an IRI that has no escapes, restoring the prefix of the longest matching base IRI."""
    longest_first = sorted(namespaces.items(), key=lambda pair: -len(pair[1]))
    replacements = {f"<{base}": f"{prefix}:" for prefix, base in longest_first} | {
        "<": ""
    }
    compact_iri = rtrim(replace_prefix(term, replacements), lit(">"))
    return when(term.startswith("<"), compact_iri).otherwise(term)


def parse_exported_object(term: Column, namespaces: Mapping[str, str]) -> list[Column]:
    """Fast path of :func:`parse_object` for this library's own output. Also restores prefixes."""
    return parse_object(
        term, partial(read_written_iri, namespaces=namespaces), undo_escapes
    )


def capture_groups(line: Column, pattern: str, num_groups: int) -> Column:
    """Extract all capture groups in one full-line match. Groups are empty if there is no match.

    Groups must not contain line feeds. The result is a single-row generator expression, which stops
    Spark from inlining the regex into every filter and expression that references a group.
    """
    template = "\n".join(f"${index}" for index in range(1, num_groups + 1))
    joined = regexp_replace(line, rf"\A(?:(?:{pattern})\z|(?s:.*))", template)
    return explode(array(split(joined, "\n")))
