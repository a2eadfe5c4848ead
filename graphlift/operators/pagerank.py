"""PageRank over distinct edges ``source -> target``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, when

from graphlift.operators.frames import join_skewed, union_all
from graphlift.storage.scratch import ScratchTable, materialize

# Number of steps that run as one job, sharing one edge shuffle, before lineage is truncated.
STEPS_PER_JOB = 3


def pagerank(
    edges: DataFrame, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Compute each ``node``'s ``score`` after a fixed number of iterations from uniform scores.

    An iteration propagates scores along the edges, then adds a uniform term to every node for
    teleportation and dangling nodes. That term is a global sum, which would force one job per
    iteration. Since propagation is linear, it is enough to propagate a unit mass per node for
    1, 2, ... steps and weight the results afterwards. Mass drops out at dangling nodes, so the
    intermediate results shrink.
    """
    source_weights = edges.groupBy("source").agg((damping / count("*")).alias("share"))
    weighted_edges = materialize(join_skewed(edges, source_weights, "source"))
    nodes = weighted_edges.select(
        explode(array("source", "target")).alias("node")
    ).distinct()

    scores = nodes.withColumn("amount", lit(1.0))
    checkpoints = []
    step_totals = []
    for first_step in range(0, iterations + 1, STEPS_PER_JOB):
        steps, step_scores = (
            range(first_step, min(first_step + STEPS_PER_JOB, iterations + 1)),
            [],
        )
        for step in steps:
            scores = _propagate_scores(scores, weighted_edges) if step else scores
            step_scores.append(scores.withColumn("step", lit(step)))
        scratch_table, amount = ScratchTable(), col("amount")
        step_metrics = {
            f"step{step}": F.sum(when(col("step") == step, amount)) for step in steps
        }
        checkpoints.append(scratch_table.save(union_all(step_scores), **step_metrics))
        step_totals.extend(scratch_table.metrics[name] or 0.0 for name in step_metrics)
        scores = checkpoints[-1].filter(col("step") == steps[-1]).drop("step")

    step_weight = lit(_compute_teleport_terms(step_totals)[::-1])[col("step")]
    return (
        union_all(checkpoints)
        .groupBy("node")
        .agg(F.sum(col("amount") * step_weight).alias("score"))
    )


def _propagate_scores(scores: DataFrame, weighted_edges: DataFrame) -> DataFrame:
    incoming_score = F.sum(col("amount") * col("share")).alias("amount")
    contributions = join_skewed(
        weighted_edges, scores.withColumnRenamed("node", "source"), "source"
    )
    return contributions.groupBy(col("target").alias("node")).agg(incoming_score)


def _compute_teleport_terms(step_totals: list[float]) -> list[float]:
    """Compute the term added to every node initially and at each iteration so scores sum to 1.

    ``step_totals[k]`` is the total mass remaining after ``k`` steps, starting from one unit per node.
    """
    teleport_terms: list[float] = []
    for _ in step_totals:
        propagated_mass = sum(
            term * total
            for term, total in zip(reversed(teleport_terms), step_totals[1:])
        )
        teleport_terms.append((1 - propagated_mass) / max(step_totals[0], 1))
    return teleport_terms
