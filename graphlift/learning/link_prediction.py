"""Link prediction by label propagation from nearby entities.

Known targets propagate along the graph's other edges for a few steps. At each step, a node
aggregates its neighbours' votes and forwards only the most informative target. Each edge therefore
carries one vote per step, and hubs never cause a pairwise join of their neighbours.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    desc,
    explode,
    lit,
    row_number,
    stack,
    struct,
    zeroifnull,
)

from graphlift.operators.frames import join_skewed, union_all
from graphlift.operators.triples import has_iri_object, links
from graphlift.storage.scratch import ScratchTable, materialize
from graphlift.vocabulary import RDF_TYPE

PROPAGATION_STEPS = 3
# Fraction of a vote's strength retained at each step.
DECAY = 0.5


def predict_links(
    triples: DataFrame, predicate: str, subjects: DataFrame, top_k: int = 5
) -> DataFrame:
    """Return the ``top_k`` existing objects of ``predicate`` per distinct ``s`` in ``subjects``.

    ``score`` is the target's prior (its share of all known links) plus its votes. Targets without
    votes rank by prior alone, so falling back to the most common targets keeps the ranking exact.
    """
    known_links = links(triples, predicate, "node", "target").distinct()
    table = ScratchTable()
    counts = table.save(known_links.groupBy("target").count(), links=F.sum("count"))
    prior = col("count") / lit(table.metrics["links"])
    priors = counts.select("target", prior.alias("share"))

    query_nodes = subjects.select(col("s").alias("node")).distinct()
    votes = join_skewed(
        _propagate_votes(_get_neighbour_edges(triples, predicate), known_links, priors),
        query_nodes,
        "node",
    )
    most_common = counts.orderBy(desc("count"), "target").limit(top_k).collect()
    fallback = lit([row.target for row in most_common]).cast("array<string>")
    candidates = union_all([votes, query_nodes.withColumn("target", explode(fallback))])

    vote_totals = candidates.groupBy("node", "target").agg(
        F.sum("strength").alias("strength")
    )
    score = F.round(zeroifnull("strength") + col("share"), 12)
    rank_window = Window.partitionBy("node").orderBy(score.desc(), "target")
    return (
        vote_totals.join(priors, "target")
        .select(
            col("node").alias("s"),
            row_number().over(rank_window).alias("rank_no"),
            col("target").alias("suggestion"),
            score.alias("score"),
        )
        .filter(col("rank_no") <= top_k)
    )


def predict_held_out_links(
    triples: DataFrame, predicate: str, held_out: Column
) -> DataFrame:
    """Remove the links whose subject ``s`` matches ``held_out``, then predict them."""
    is_held_out = (col("p") == predicate) & has_iri_object() & held_out
    return predict_links(
        triples.filter(~is_held_out), predicate, triples.filter(is_held_out)
    )


def _get_neighbour_edges(triples: DataFrame, predicate: str) -> DataFrame:
    """Return edges in both directions, excluding ``predicate`` and ``rdf:type``.

    The columns are ``node`` (source), ``listener`` (destination) and ``tie`` (edge type).
    """
    other_links = triples.filter(has_iri_object() & ~col("p").isin(predicate, RDF_TYPE))
    forward, backward = (concat(lit(direction), "p") for direction in ("out ", "in "))
    bidirectional = stack(lit(2), "s", "o", forward, "o", "s", backward)
    return other_links.select(bidirectional.alias("node", "listener", "tie")).distinct()


def _add_edge_weights(edges: DataFrame, known_links: DataFrame) -> DataFrame:
    """Weight each edge type by how often a target of the source is shared by the destination."""
    labelled_nodes = known_links.select(col("node").alias("listener")).distinct()
    votes = join_skewed(
        join_skewed(edges, labelled_nodes, "listener"), known_links, "node"
    )
    dst_targets = known_links.toDF("listener", "target").withColumn("agrees", lit(True))
    joined = join_skewed(votes, dst_targets, ["listener", "target"], "left")
    match_count = count("agrees")
    weights = joined.groupBy("tie").agg(
        ((match_count + 1) / (count("*") + 2)).alias("trust")
    )
    return join_skewed(edges, weights, "tie", "left").fillna({"trust": 0.5}).drop("tie")


def _propagate_votes(
    edges: DataFrame, known_links: DataFrame, priors: DataFrame
) -> DataFrame:
    """Return the vote ``strength`` that each ``node`` receives per ``target`` at each step."""
    weighted_edges = materialize(_add_edge_weights(edges, known_links))
    self_links = priors.select(col("target").alias("node"), "target")
    votes = known_links.union(self_links).withColumn("strength", lit(1.0))
    votes_by_step = []
    for step in range(PROPAGATION_STEPS):
        # Normalize by the prior, since a globally common target says little about a neighbourhood.
        lift = F.round(col("strength") / col("share"), 9)
        best_target = F.max(struct(lift, "target"))["target"].alias("target")
        messages = votes.join(priors, "target").groupBy("node").agg(best_target)
        votes = materialize(
            join_skewed(weighted_edges, messages, "node")
            .groupBy(col("listener").alias("node"), "target")
            .agg((F.sum("trust") * DECAY**step).alias("strength"))
        )
        votes_by_step.append(votes)
    return union_all(votes_by_step)
