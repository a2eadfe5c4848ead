"""Map a graph to another ontology using axioms that map source terms to target terms."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    replace,
    sort_array,
    when,
)

from graphlift.operators.triples import (
    TRIPLE_COLUMNS,
    has_iri_object,
    is_type_assertion,
)
from graphlift.vocabulary import STRAY_ESCAPE

CLASS_RULE = "map:class"
PROPERTY_RULE = "map:property"
INVERSE_RULE = "map:inverse"


def map_triples(triples: DataFrame, axioms: DataFrame) -> DataFrame:
    """Apply every matching rule to each triple, keeping duplicates and dropping unmatched triples.

    A class rule renames a class and a property rule renames a predicate. An inverse rule renames
    the predicate and also swaps the subject and object.
    """
    rule, target = col("rule"), col("target")
    class_rules = axioms.toDF("o", "rule", "target").filter(rule == CLASS_RULE)
    mapped_types = (
        triples.filter(is_type_assertion())
        .join(class_rules, "o")
        .withColumn("o", target)
    )

    is_inverse = rule == INVERSE_RULE
    predicate_rules = axioms.toDF("p", "rule", "target").filter(
        is_inverse | (rule == PROPERTY_RULE)
    )
    mapped_predicates = (
        triples.join(predicate_rules, "p")
        .filter(~is_inverse | has_iri_object())
        .withColumns(
            {
                "s": when(is_inverse, col("o")).otherwise(col("s")),
                "p": target,
                "o": when(is_inverse, col("s")).otherwise(col("o")),
            }
        )
    )
    return mapped_types.select(*TRIPLE_COLUMNS).union(
        mapped_predicates.select(*TRIPLE_COLUMNS)
    )


def strip_stray_escapes(triples: DataFrame) -> DataFrame:
    """Remove :data:`STRAY_ESCAPE` from literals in a single pass."""
    cleaned = replace("o", lit(STRAY_ESCAPE))
    return triples.withColumn("o", when(has_iri_object(), col("o")).otherwise(cleaned))


def compute_coverage(triples: DataFrame, axioms: DataFrame) -> DataFrame:
    """Report the ``targets`` and total and unmapped triple counts per class and predicate in use."""
    p = col("p")
    usage = (
        triples.distinct()
        .groupBy(
            when(is_type_assertion(), "class")
            .otherwise("predicate")
            .alias("term_kind"),
            when(is_type_assertion(), col("o")).otherwise(p).alias("term"),
        )
        .agg(count("*").alias("triples"), count("datatype").alias("literals"))
    )
    rules = (
        axioms.filter(p.isin(CLASS_RULE, PROPERTY_RULE, INVERSE_RULE))
        .groupBy(
            when(p == CLASS_RULE, "class").otherwise("predicate").alias("term_kind"),
            col("s").alias("term"),
        )
        .agg(
            sort_array(collect_set("o")).alias("targets"),
            bool_and(p == INVERSE_RULE).alias("only_inverse"),
        )
    )
    unmapped_count = (
        when(col("targets").isNull(), col("triples"))
        .when(col("only_inverse"), col("literals"))
        .otherwise(0)
    )
    return usage.join(rules, ["term_kind", "term"], "left").select(
        "term_kind",
        "term",
        "triples",
        coalesce("targets", array()).alias("targets"),
        unmapped_count.alias("lost_triples"),
    )
