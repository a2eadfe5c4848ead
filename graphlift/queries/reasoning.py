"""Iterative reasoning and ranking jobs for the freight depot graph."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from graphlift.operators import reasoning
from graphlift.operators.frames import union_all
from graphlift.operators.pagerank import pagerank
from graphlift.operators.patterns import Node, Pattern
from graphlift.operators.reasoning import Rule
from graphlift.operators.rule_table import read_rules
from graphlift.operators.triples import has_iri_object
from graphlift.plans.graphs import merge_same_entities
from graphlift.queries.datasets import axioms, graph, table
from graphlift.storage.scratch import create_scratch_folder
from graphlift.vocabulary import OWL_SAME_AS, RDF_TYPE, RDFS_SUBCLASS_OF

logger = logging.getLogger(__name__)

UNKNOWN_ENTITY = "i:unknown"

_X, _Y, _Z = Node("x"), Node("y"), Node("z")
DEPOT_RULES = (
    # An instance of a class is also an instance of its superclasses.
    Rule(
        Pattern(_X, RDF_TYPE, _Z),
        [Pattern(_X, RDF_TYPE, _Y), Pattern(_Y, RDFS_SUBCLASS_OF, _Z)],
    ),
    # An owner controls every entity it owns, directly or transitively.
    Rule(Pattern(_X, "dp:controls", _Y), [Pattern(_Y, "dp:owner", _X)]),
    Rule(
        Pattern(_X, "dp:controls", _Z),
        [Pattern(_X, "dp:controls", _Y), Pattern(_Z, "dp:owner", _Y)],
    ),
    # An employee answers to every entity that controls their employer.
    Rule(
        Pattern(_X, "dp:answersTo", _Z),
        [Pattern(_X, "dp:worksFor", _Y), Pattern(_Z, "dp:controls", _Y)],
    ),
)


def infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer all classes of each entity, with their distance in the class hierarchy."""
    return reasoning.infer_types(graph(spark, data_dir), axioms(spark, data_dir))


def transitive_property_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transitive closure of each transitive property, with path lengths."""
    return reasoning.close_transitive_properties(
        graph(spark, data_dir), axioms(spark, data_dir)
    )


def merge_same_as(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the graph with each group of ``owl:sameAs`` entities merged under a canonical IRI."""
    return merge_same_entities(
        graph(spark, data_dir), create_scratch_folder(spark), [UNKNOWN_ENTITY]
    )


def rank_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank for every linked entity, ignoring ``rdf:type`` and ``owl:sameAs`` edges."""
    is_link = has_iri_object() & ~col("p").isin(RDF_TYPE, OWL_SAME_AS)
    edges = graph(spark, data_dir).filter(is_link).select("s", "o").distinct()
    return pagerank(edges.toDF("source", "target")).toDF("iri", "score")


def derive_by_recursive_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply :data:`DEPOT_RULES` to the graph and its ontology and return the new triples."""
    facts = union_all([graph(spark, data_dir), axioms(spark, data_dir)])
    return reasoning.apply_rules(facts, DEPOT_RULES)


def apply_rule_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new triples inferred by user rules in ``graph_rules``. Log and skip invalid rules."""
    rules, errors = read_rules(table(spark, data_dir, "graph_rules"))
    for rule_id, error in errors.items():
        logger.warning("ignoring rule %s: %s", rule_id, error)
    facts = union_all([graph(spark, data_dir), axioms(spark, data_dir)])
    return reasoning.apply_rules(facts, rules)
