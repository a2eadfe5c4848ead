"""Validate a graph against its ontology, which is given as axioms ``s``, ``p``, ``o``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_overlap,
    bool_or,
    col,
    collect_set,
    explode,
    get,
    lit,
    size,
    when,
)

from graphlift.functions.literals import is_valid_for_datatype
from graphlift.operators.frames import join_skewed, union_all
from graphlift.operators.triples import (
    TRIPLE_COLUMNS,
    has_iri_object,
    links,
    terms_of_type,
)
from graphlift.vocabulary import OWL_CLASS, RDF_TYPE, RDFS_DOMAIN, RDFS_RANGE


def _with_property_violations(
    triples: DataFrame, axioms: DataFrame, undeclared_label: str
) -> DataFrame:
    """Return all triples except ``rdf:type`` triples, each with an array of ``violations``.

    Violations are listed in the order ``undeclared_label`` (for an undeclared property),
    ``domain``, ``range``. Multiple domains or ranges are treated as alternatives, and only
    explicitly asserted types count. Node types are filtered to those used in a domain or range
    axiom, so the ontology bounds the number of types collected per node.
    """
    p, o = col("p"), col("o")
    declarations = axioms.groupBy(col("s").alias("property")).agg(
        bool_or(p == RDF_TYPE).alias("declared"),
        collect_set(when(p == RDFS_DOMAIN, o)).alias("domains"),
        collect_set(when(p == RDFS_RANGE, o)).alias("ranges"),
    )
    node_types = (
        links(triples, RDF_TYPE)
        .join(
            axioms.filter(p.isin(RDFS_DOMAIN, RDFS_RANGE)).select(o), "o", "left_semi"
        )
        .groupBy("s")
        .agg(collect_set(o).alias("subject_types"))
    )
    with_subject_types = join_skewed(
        triples.filter(p != RDF_TYPE), node_types, "s", "left"
    )
    with_types = join_skewed(
        with_subject_types.filter(has_iri_object()),
        node_types.toDF("o", "object_types"),
        "o",
        "left",
    ).unionByName(
        with_subject_types.filter(~has_iri_object()).withColumn(
            "object_types", array("datatype")
        )
    )
    with_declarations = join_skewed(
        with_types, declarations.withColumnRenamed("property", "p"), "p", "left"
    )

    def has_type_mismatch(allowed_col: str, actual_col: str) -> Column:
        return (size(allowed_col) > 0) & ~arrays_overlap(
            allowed_col, actual_col
        ).eqNullSafe(True)

    violations = array(
        when(~col("declared").eqNullSafe(True), undeclared_label),
        when(has_type_mismatch("domains", "subject_types"), "domain"),
        when(has_type_mismatch("ranges", "object_types"), "range"),
    )
    return with_declarations.select(
        *TRIPLE_COLUMNS, array_compact(violations).alias("violations")
    )


def find_violations(triples: DataFrame, axioms: DataFrame) -> DataFrame:
    """Return one row per distinct triple and property or ``undeclared_class`` violation."""
    property_violations = _with_property_violations(
        triples, axioms, "undeclared_property"
    ).select(*TRIPLE_COLUMNS, explode("violations").alias("violation"))
    classes = terms_of_type(axioms, OWL_CLASS, "o").withColumn("is_class", lit(True))
    type_assertions = join_skewed(
        triples.filter(col("p") == RDF_TYPE), classes, "o", "left"
    )
    class_violations = type_assertions.filter(
        col("is_class").isNull() | ~has_iri_object()
    ).select(*TRIPLE_COLUMNS, lit("undeclared_class").alias("violation"))
    return property_violations.union(class_violations).distinct()


def with_first_violation(triples: DataFrame, axioms: DataFrame) -> DataFrame:
    """Return every triple with its first property ``violation``, or null if it has none."""
    validated = _with_property_violations(triples, axioms, "undeclared")
    first_violations = validated.select(
        *TRIPLE_COLUMNS, get("violations", 0).alias("violation")
    )
    return union_all(
        [first_violations, triples.filter(col("p") == RDF_TYPE).select(*TRIPLE_COLUMNS)]
    )


def find_value_violations(triples: DataFrame, axioms: DataFrame) -> DataFrame:
    """Find ``ill_formed`` literals and functional properties with ``several_values``."""
    ill_formed = triples.filter(
        ~is_valid_for_datatype(col("o"), col("datatype"))
    ).distinct()
    functional_properties = terms_of_type(axioms, "owl:FunctionalProperty", "p")
    functional_triples = join_skewed(
        triples, functional_properties, "p", "left_semi"
    ).distinct()
    multivalued_keys = (
        functional_triples.groupBy("s", "p").count().filter(col("count") > 1)
    )
    multivalued_triples = join_skewed(
        functional_triples, multivalued_keys, ["s", "p"], "left_semi"
    )
    return ill_formed.select(
        *TRIPLE_COLUMNS, lit("ill_formed").alias("violation")
    ).union(multivalued_triples.select(*TRIPLE_COLUMNS, lit("several_values")))
