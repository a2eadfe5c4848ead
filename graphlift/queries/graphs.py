"""Jobs that query, validate, map and reshape the freight depot graph in ``graph_triples``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from graphlift.operators import conformance, mapping, summaries
from graphlift.operators.frames import union_all
from graphlift.operators.patterns import (
    Literal,
    Node,
    Pattern,
    Value,
    match_each,
    solve,
)
from graphlift.operators.triples import TRIPLE_COLUMNS, links
from graphlift.plans import graphs as jobs
from graphlift.queries.datasets import NAMESPACES, axioms, graph, table
from graphlift.sources.compact import IDS
from graphlift.storage.outputs import publish, write_table
from graphlift.storage.scratch import create_scratch_folder
from graphlift.vocabulary import (
    INSTANCE_GRAPH,
    OWL_SAME_AS,
    PROVENANCE_GRAPH,
    RDF_TYPE,
    SCHEMA_GRAPH,
    XSD_BOOLEAN,
)

MAIN_SITE = "i:n0"
FALSE = Literal("false", XSD_BOOLEAN)

# One pattern for each non-empty combination of bound subject, predicate and object.
LOOKUP_PATTERNS = {
    1: Pattern(s=MAIN_SITE),
    2: Pattern(p="dp:worksFor"),
    3: Pattern(o=MAIN_SITE),
    4: Pattern(s=MAIN_SITE, p="dp:handles"),
    5: Pattern(s=MAIN_SITE, o="dp:site"),
    6: Pattern(p="dp:active", o=FALSE),
    7: Pattern(MAIN_SITE, RDF_TYPE, "dp:site"),
}


def match_triple_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the triples matching each pattern in :data:`LOOKUP_PATTERNS`."""
    return match_each(graph(spark, data_dir), LOOKUP_PATTERNS)


def join_graph_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return articles shipped by companies not marked inactive, with company site and site name."""
    shipment, company, site, article = map(
        Node, ("shipment", "company", "site", "article")
    )
    solutions = solve(
        graph(spark, data_dir),
        required=[
            Pattern(company, RDF_TYPE, "dp:company"),
            Pattern(company, "dp:locatedAt", site),
            Pattern(shipment, "dp:sender", company),
            Pattern(shipment, "dp:carries", article),
        ],
        optional=[Pattern(site, "dp:name", Value("name"))],
        absent=[Pattern(company, "dp:active", FALSE)],
    )
    site_name = col("name.o").alias("site_name")
    return solutions.select(
        "shipment", "company", "site", "article", site_name
    ).distinct()


def compact_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary-encode and store all graphs, then return the decoded triples with their IDs."""
    index = jobs.compact(
        table(spark, data_dir, "graph_triples"), create_scratch_folder(spark)
    )
    return index.triples().select("graph_name", *TRIPLE_COLUMNS, *IDS)


def search_compact_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all graphs in compact form and query the main site's outgoing and incoming triples."""
    index = jobs.compact(
        table(spark, data_dir, "graph_triples"), create_scratch_folder(spark)
    )
    incoming = index.triples(Pattern(o=MAIN_SITE)).filter(col("s") != MAIN_SITE)
    return (
        index.triples(Pattern(s=MAIN_SITE))
        .union(incoming)
        .select("graph_name", *TRIPLE_COLUMNS)
    )


def inspect_ambiguous_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all graphs and query the outgoing and incoming triples of multi-class entities."""
    index = jobs.compact(
        table(spark, data_dir, "graph_triples"), create_scratch_folder(spark)
    )
    entity_types = links(graph(spark, data_dir), RDF_TYPE, "entity", "class").distinct()
    return jobs.look_up(
        index, entity_types.groupBy("entity").count().filter(col("count") > 1)
    )


def shipments_of_inactive_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all graphs and query the shipments and articles sent by each inactive company.

    Companies with an ``owl:sameAs`` link are excluded, as they may be active under another IRI.
    """
    index = jobs.compact(
        table(spark, data_dir, "graph_triples"), create_scratch_folder(spark)
    )
    company, shipment, article = map(Node, ("company", "shipment", "article"))
    solutions = index.solve(
        required=[
            Pattern(company, "dp:active", FALSE),
            Pattern(shipment, "dp:sender", company),
        ],
        optional=[Pattern(shipment, "dp:carries", article)],
        absent=[Pattern(company, OWL_SAME_AS)],
        within=col("graph_name") == INSTANCE_GRAPH,
    )
    return solutions.select("company", "shipment", "article")


def extract_neighbourhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all graphs and extract the instance subgraph within two hops of any vehicle."""
    index = jobs.compact(
        table(spark, data_dir, "graph_triples"), create_scratch_folder(spark)
    )
    instance_filter = col("graph_name") == INSTANCE_GRAPH
    vehicles = index.solve(
        [Pattern(Node("entity"), RDF_TYPE, "dp:vehicle")], within=instance_filter
    )
    return jobs.neighbourhood(index, vehicles, radius=2, within=instance_filter).drop(
        "graph_name"
    )


def describe_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all graphs and the ontology, then query all triples that describe each site."""
    ontology = axioms(spark, data_dir).withColumn("graph_name", lit(SCHEMA_GRAPH))
    quads = union_all([table(spark, data_dir, "graph_triples"), ontology])
    return jobs.describe_members(
        jobs.compact(quads, create_scratch_folder(spark)), "dp:site"
    )


def render_turtle_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each graph as Turtle and return the serialized block for each subject."""
    quads = table(spark, data_dir, "graph_triples", spread=True)
    return jobs.write_turtle(quads, create_scratch_folder(spark), NAMESPACES)


def check_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find triples that use an undeclared term or violate a property's domain or range."""
    return conformance.find_violations(graph(spark, data_dir), axioms(spark, data_dir))


def check_property_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find literals invalid for their datatype and functional properties with multiple values."""
    return conformance.find_value_violations(
        graph(spark, data_dir), axioms(spark, data_dir)
    )


def mapping_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the mapping targets and unmapped triple count for each class and predicate."""
    return mapping.compute_coverage(graph(spark, data_dir), axioms(spark, data_dir))


def rebuild_mapped_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the depot to the market ontology, store it and return each triple with any violation."""
    triples = graph(spark, data_dir)
    rules = axioms(spark, data_dir)
    return jobs.rebuild_mapped(triples, rules, create_scratch_folder(spark), NAMESPACES)


def class_property_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute property usage counts by subject class and object class or datatype."""
    return summaries.class_property_statistics(graph(spark, data_dir))


def rebuild_rows_from_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot shipments into a table with one column per property, then write and return it."""
    shipments = summaries.pivot_class_to_rows(
        graph(spark, data_dir),
        "dp:shipment",
        literals={name: f"dp:{name}" for name in ("code", "weight", "units", "opened")},
        single_links={"sender": "dp:sender"},
        link_lists={"carries": "dp:carries"},
    )
    with publish(spark, create_scratch_folder(spark)) as run:
        return write_table(shipments, run)


def trace_literal_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each literal to its source column and table, where recorded in the provenance graph."""
    provenance = graph(spark, data_dir, PROVENANCE_GRAPH)
    return summaries.literal_lineage(graph(spark, data_dir), provenance)
