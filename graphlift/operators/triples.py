"""Triple schema and helpers. A graph has columns ``s``, ``p``, ``o``, ``datatype`` and ``lang``.

``datatype`` is null exactly when ``o`` is an IRI. Otherwise ``o`` is a literal's unescaped text.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrays_zip, col, lit, posexplode

from graphlift.operators.frames import constant_array, union_all
from graphlift.vocabulary import RDF_TYPE

OBJECT_COLUMNS = ("o", "datatype", "lang")
TRIPLE_COLUMNS = ("s", "p", *OBJECT_COLUMNS)
TRIPLE_SCHEMA = ", ".join(f"{name} string" for name in TRIPLE_COLUMNS)


class Template(NamedTuple):
    """A template that generates one triple per row. Strings are treated as constants."""

    s: Column | str
    p: Column | str
    o: Column | str
    datatype: Column | str | None = None
    lang: Column | str | None = None


class TripleMap(NamedTuple):
    """Part of a lifted graph: source rows and the triple templates to apply to each.

    Writers can serialize this directly because predicates and datatypes are constants, literals
    have no language tag, and every non-constant IRI identifies an entity.
    """

    rows: DataFrame
    templates: Sequence[Template]


def emit_triples(
    df: DataFrame, templates: Sequence[Template], keep_columns: Sequence[str] = ()
) -> DataFrame:
    """Generate each row's triples in a single pass, passing through ``keep_columns``.

    Triples with a null subject or object are dropped. Only terms that vary by both row and
    template are exploded. Constants are looked up by template index, which keeps the generated
    code small enough for the JVM to compile.
    """
    terms, term_arrays = [], []
    for name, values in zip(TRIPLE_COLUMNS, zip(*templates)):
        if name != "o" and all(value is values[0] for value in values):
            term = lit(values[0]).cast("string")
        elif name != "o" and not any(isinstance(value, Column) for value in values):
            term = constant_array(values, "string")[col("template_no")]
        else:
            term_arrays.append(array([lit(value) for value in values]).alias(name))
            term = col(f"varying.{name}")
        terms.append(term.alias(name))
    exploded_terms = posexplode(arrays_zip(*term_arrays)).alias(
        "template_no", "varying"
    )
    return (
        df.select("*", exploded_terms)
        .select(*keep_columns, *terms)
        .dropna(subset=["s", "o"])
    )


def maps_to_triples(triple_maps: Iterable[TripleMap]) -> DataFrame:
    """Expand the triple maps into a single DataFrame of triples."""
    return union_all(emit_triples(*triple_map) for triple_map in triple_maps)


def has_iri_object() -> Column:
    """Return a condition matching triples whose object is an IRI rather than a literal."""
    return col("datatype").isNull()


def is_type_assertion() -> Column:
    """Return a condition matching ``rdf:type`` triples with an IRI object."""
    return (col("p") == RDF_TYPE) & has_iri_object()


def links(
    triples: DataFrame, predicate: str, source: str = "s", target: str = "o"
) -> DataFrame:
    """Select a predicate's subjects and IRI objects as ``source`` and ``target``, keeping duplicates."""
    matching = triples.filter((col("p") == predicate) & has_iri_object())
    return matching.select(col("s").alias(source), col("o").alias(target))


def terms_of_type(axioms: DataFrame, class_iri: str, output_column: str) -> DataFrame:
    """Return the distinct terms an ontology declares as instances of a class, in ``output_column``."""
    declared = axioms.filter((col("p") == RDF_TYPE) & (col("o") == class_iri))
    return declared.select(col("s").alias(output_column)).distinct()
