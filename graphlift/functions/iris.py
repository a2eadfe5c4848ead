"""Generate IRIs and rewrite their prefixes."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    create_map,
    instr,
    lit,
    replace,
    sha2,
    substr,
    substring_index,
    try_element_at,
    url_encode,
    when,
)
from pyspark.sql.types import BooleanType, DataType, NumericType

from graphlift.functions.literals import lexical_form
from graphlift.vocabulary import encode_name, row_prefix

# Maps each prefix to its base IRI. Use a Column for a base that varies by row.
Namespaces = Mapping[str, str | Column]


class KeyPart(NamedTuple):
    """One column of a row's key."""

    name: str
    value: Column
    data_type: DataType


def percent_encode(text: Column) -> Column:
    """Encode each UTF-8 byte outside ``A-Za-z0-9-._~`` as ``%XX``, per RFC 3986."""
    encoded = url_encode(text)
    for form_style, rfc_style in (("+", "%20"), ("*", "%2A"), ("%7E", "~")):
        encoded = replace(encoded, lit(form_style), lit(rfc_style))
    return encoded


def keyed_row_iri(table: str, key: Sequence[KeyPart]) -> Column:
    """Build a row's IRI from its key, e.g. ``i:product/category=2;id=7``.

    The IRI depends only on the row, so no coordination between executors is needed.
    """
    return concat(lit(row_prefix(table)), _format_key(key))


def keyless_row_iri(table: str, cells: Sequence[KeyPart]) -> Column:
    """Build a row's IRI from the SHA-256 of its non-null values, so duplicate rows share an IRI."""
    return concat(lit(f"{row_prefix(table)}row-"), sha2(_format_key(cells), 256))


def _format_key(parts: Sequence[KeyPart]) -> Column:
    pairs = []
    for name, value, data_type in parts:
        text = lexical_form(value, data_type)
        if not isinstance(data_type, (NumericType, BooleanType)):
            text = percent_encode(text)
        pairs.append(concat(lit(f"{encode_name(name)}="), text))
    return concat_ws(";", *pairs)


def expand_prefix(iri: Column, namespaces: Namespaces | Column) -> Column:
    """Expand a known prefix to its base IRI, once. ``namespaces`` may be a map column."""
    if not isinstance(namespaces, Column):
        if not namespaces:
            return iri
        namespaces = create_map(
            *(lit(part) for pair in namespaces.items() for part in pair)
        )
    colon_pos = instr(iri, ":")
    base = when(colon_pos > 0, try_element_at(namespaces, substring_index(iri, ":", 1)))
    return coalesce(concat(base, substr(iri, colon_pos + 1)), iri)


def replace_prefix(text: Column, replacements: Mapping[str, str]) -> Column:
    """Apply the first matching prefix replacement to the text, once."""
    cases = [
        when(text.startswith(old), concat(lit(new), substr(text, lit(len(old) + 1))))
        for old, new in replacements.items()
    ]
    return coalesce(*cases, text)


def is_http_iri(iri: Column) -> Column:
    """Check whether the IRI uses the HTTP or HTTPS scheme."""
    return iri.startswith("http://") | iri.startswith("https://")
