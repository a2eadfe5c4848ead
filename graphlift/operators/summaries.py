"""Summary tables derived from a graph: statistics, per-class pivots and literal lineage."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    lit,
    sort_array,
    struct,
    when,
)

from graphlift.operators.frames import filter_by_batch_keys
from graphlift.operators.triples import OBJECT_COLUMNS, has_iri_object, links
from graphlift.vocabulary import (
    COLUMN_TABLE,
    LITERAL_RECORD,
    RDF_TYPE,
    USING_PREDICATE,
    VALUE_IN_COLUMN,
)

UNTYPED = "untyped"


def class_property_statistics(triples: DataFrame) -> DataFrame:
    """Count triples, subjects and objects per ``subject_class``, ``p`` and ``object_type``.

    A triple is counted once per combination of asserted subject class and object type. The object
    type is an asserted class for IRIs and the datatype for literals.
    """
    classes = links(triples, RDF_TYPE).distinct()
    facts = triples.filter(col("p") != RDF_TYPE).distinct()
    iri_facts = facts.filter(has_iri_object()).join(
        classes.toDF("o", "object_type"), "o", "left"
    )
    literal_facts = facts.filter(~has_iri_object()).withColumn(
        "object_type", col("datatype")
    )
    return (
        iri_facts.unionByName(literal_facts)
        .join(classes.toDF("s", "subject_class"), "s", "left")
        .fillna(UNTYPED, ["subject_class", "object_type"])
        .groupBy("subject_class", "p", "object_type")
        .agg(
            count("*").alias("triples"),
            count_distinct("s").alias("subjects"),
            count_distinct(struct(*OBJECT_COLUMNS)).alias("objects"),
        )
    )


def pivot_class_to_rows(
    triples: DataFrame,
    class_iri: str,
    literals: Mapping[str, str],
    single_links: Mapping[str, str],
    link_lists: Mapping[str, str],
) -> DataFrame:
    """Pivot a class to one row per instance ``s``, with one column per mapped property.

    If a single-valued column has multiple values, the minimum is used, and ``conflicts`` counts
    the affected columns. List columns are deduplicated and sorted.
    """
    p, o = col("p"), col("o")
    is_link = has_iri_object()
    is_member = (p == RDF_TYPE) & (o == class_iri) & is_link
    scalar_exprs = {
        name: when((p == iri) & ~is_link, o) for name, iri in literals.items()
    }
    scalar_exprs |= {
        name: when((p == iri) & is_link, o) for name, iri in single_links.items()
    }
    list_exprs = {
        name: when((p == iri) & is_link, o) for name, iri in link_lists.items()
    }
    conflict_flags = [
        (F.min(value) < F.max(value)).eqNullSafe(True)
        for value in scalar_exprs.values()
    ]

    is_mapped = p.isin(*literals.values(), *single_links.values(), *link_lists.values())
    return (
        filter_by_batch_keys(
            triples.filter(is_mapped | is_member), triples.filter(is_member), ["s"]
        )
        .groupBy("s")
        .agg(
            *(F.min(value).alias(name) for name, value in scalar_exprs.items()),
            *(
                sort_array(collect_set(value)).alias(name)
                for name, value in list_exprs.items()
            ),
            sum((flag.cast("int") for flag in conflict_flags), lit(0)).alias(
                "conflicts"
            ),
        )
    )


def literal_lineage(instances: DataFrame, provenance: DataFrame) -> DataFrame:
    """Return the source columns and tables for each subject and predicate with ``literals``.

    Pairs with no source column in the provenance get a single row with null lineage columns.
    """
    literal_counts = (
        instances.filter(~has_iri_object())
        .groupBy("s", "p")
        .agg(count_distinct(struct(*OBJECT_COLUMNS)).alias("literals"))
    )
    source_columns = (
        links(provenance, LITERAL_RECORD, "s", "record")
        .distinct()
        .join(links(provenance, USING_PREDICATE, "record", "p").distinct(), "record")
        .join(
            links(provenance, VALUE_IN_COLUMN, "record", "column_node").distinct(),
            "record",
        )
        .drop("record")
        .distinct()
    )
    source_tables = links(
        provenance, COLUMN_TABLE, "column_node", "table_node"
    ).distinct()
    lineage = source_columns.join(source_tables, "column_node", "left")
    return literal_counts.join(lineage, ["s", "p"], "left").select(
        "s", "p", "column_node", "table_node", "literals"
    )
