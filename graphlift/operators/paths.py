"""Iterative graph traversals over ``source -> target`` edges, with no limit on path length.

Where possible, each iteration multiplies the distance covered, so the iteration count is
logarithmic in the longest path. Each iteration checkpoints to a scratch table to survive
executor loss.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    nullif,
    when,
)

from graphlift.operators.frames import BROADCAST_ROWS, join_skewed, union_all
from graphlift.storage.scratch import AppendOnlyScratchTable, ScratchTable, materialize

# Number of jumps chained per iteration. Their joins reuse one shuffle of the jump table.
JUMPS_PER_PASS = 4
# Frontier iterations after which a traversal is deep enough to justify pointer jumping.
FRONTIER_PASSES = 8


def hop_distances(
    seeds: DataFrame,
    edges: DataFrame,
    unbranched: bool = False,
    single_target: bool = False,
) -> DataFrame:
    """Return the minimum ``hops`` to every ``node`` reachable from ``seeds``.

    ``seeds`` must have both columns. Each iteration expands a frontier and writes only nodes that
    are new or reached by a shorter path. Set ``single_target`` only if out-degree is at most one.
    The frontier then cannot grow, so once it is small it is broadcast to avoid shuffling the edges.

    Set ``unbranched`` only if the maximum out-degree or the maximum in-degree is at most one. The
    number of paths of any given length is then bounded by the node count, so deep traversals can
    switch to pointer jumping.
    """
    visited = AppendOnlyScratchTable()
    jumps = edges.select(col("source").alias("node"), "target")
    frontier = seeds.select("node", "hops")
    frontier_size = seeds.count()
    jump_results = []
    for iteration in count():
        if unbranched and iteration == FRONTIER_PASSES:
            jump_results.append(_distances_by_pointer_jumping(frontier, jumps))
            break
        reached = _advance_frontier(
            frontier, jumps, 1, single_target and frontier_size <= BROADCAST_ROWS
        )
        if iteration:
            previous = visited.read().select("node", "hops").toDF("seen", "before")
            not_improved = (col("node") == col("seen")) & (col("hops") >= col("before"))
            reached = reached.join(previous, not_improved, "left_anti")
        new_rows = visited.add(reached, open=count_if("open"))
        if not (frontier_size := visited.metrics["open"]):
            break
        frontier = new_rows.filter("open").select("node", "hops")
    return (
        union_all([visited.read(), *jump_results])
        .groupBy("node")
        .agg(F.min("hops").alias("hops"))
    )


def _advance_frontier(
    frontier: DataFrame, jumps: DataFrame, jump_length: int, use_broadcast: bool = False
) -> DataFrame:
    """Expand the frontier, returning each ``node`` with its minimum ``hops`` and ``open`` flag."""
    candidates = [frontier]
    for _ in range(JUMPS_PER_PASS - 1):
        neighbors = jumps.join(
            broadcast(candidates[-1]) if use_broadcast else candidates[-1], "node"
        )
        candidates.append(
            neighbors.select("target", col("hops") + jump_length).toDF("node", "hops")
        )
    # Earlier steps are already expanded, so only nodes from the last step can remain open.
    candidates[:-1] = [df.withColumn("followed", col("hops")) for df in candidates[:-1]]
    min_hops = F.min("hops")
    is_open = ~min_hops.eqNullSafe(F.min("followed"))
    return (
        union_all(candidates)
        .groupBy("node")
        .agg(min_hops.alias("hops"), is_open.alias("open"))
    )


def _distances_by_pointer_jumping(seeds: DataFrame, jumps: DataFrame) -> DataFrame:
    scratch = ScratchTable()
    distances = seeds
    jump_length = 1
    while True:
        state = union_all(
            [_advance_frontier(distances, jumps, jump_length), _extend_jumps(jumps)]
        )
        state = scratch.save(state, open=count_if("open"))
        distances = state.filter(col("hops").isNotNull()).select("node", "hops")
        if not scratch.metrics["open"]:
            return distances
        jumps = state.filter(col("target").isNotNull()).select("node", "target")
        jump_length *= JUMPS_PER_PASS


def _extend_jumps(jumps: DataFrame) -> DataFrame:
    extended = jumps
    next_jumps = jumps.toDF("target", "further")
    for _ in range(JUMPS_PER_PASS - 1):
        extended = extended.join(next_jumps, "target").select(
            "node", col("further").alias("target")
        )
    return extended


def ring_members(edges: DataFrame) -> DataFrame:
    """Return each ``node`` on a cycle, with the cycle's minimum node as ``lowest``.

    Out-degree must be at most one. Each iteration prunes nodes whose path has ended or that have
    no incoming jump. Once nothing is pruned, the jumps form a permutation of the remaining nodes,
    so those nodes must lie on cycles.
    """
    scratch = ScratchTable()
    state = edges.select(
        col("source").alias("node"), "target", col("source").alias("lowest")
    )
    previous_size = None
    while True:
        next_jumps = state.toDF("target", "further", "lowest_further")
        target_nodes = state.select(col("target").alias("node")).distinct()
        advanced = state.join(target_nodes, "node").withColumn("before", col("lowest"))
        for _ in range(JUMPS_PER_PASS - 1):
            advanced = advanced.join(next_jumps, "target").select(
                "node",
                col("further").alias("target"),
                F.least("lowest", "lowest_further").alias("lowest"),
                "before",
            )
        updated_count = count_if(col("lowest") < col("before"))
        state = scratch.save(advanced, size=F.count("*"), lowered=updated_count).drop(
            "before"
        )
        if (
            scratch.metrics["size"] in (0, previous_size)
            and not scratch.metrics["lowered"]
        ):
            return state.drop("target")
        previous_size = scratch.metrics["size"]


def find_terminal_nodes(pointers: DataFrame) -> DataFrame:
    """Follow ``target`` from each ``node`` and return its terminal node ``end`` and the ``hops``.

    Terminal nodes have a null target. All other targets must exist as nodes, and the graph must
    be acyclic.
    """
    scratch = ScratchTable()
    is_terminal = col("target").isNull()
    state = pointers.select(
        "node",
        coalesce("target", "node").alias("end"),
        (~is_terminal).cast("int").alias("hops"),
        is_terminal.alias("arrived"),
    )
    while True:
        state = scratch.save(state, walking=count_if(~col("arrived")))
        if not scratch.metrics["walking"]:
            return state.drop("arrived")
        next_jumps = state.toDF("end", "further", "hops_further", "arrives")
        active = state.filter(~col("arrived"))
        for _ in range(JUMPS_PER_PASS - 1):
            active = (
                active.join(next_jumps, "end")
                .select("node", "further", col("hops") + col("hops_further"), "arrives")
                .toDF(*state.columns)
            )
        state = state.filter("arrived").union(active)


def dependency_levels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the longest path length from each ``node`` as ``level``, or null if it reaches a cycle.

    Each step keeps only the nodes that have a longer path. Once a step removes nothing, every
    remaining node has an edge to a remaining node and must therefore reach a cycle.
    """
    scratch = ScratchTable()
    levels = nodes.select("node", lit(0).alias("level"))
    depth = 0
    while True:
        level_dfs = [levels]
        remaining = levels.filter(col("level") == depth).select("node")
        for _ in range(JUMPS_PER_PASS):
            depth += 1
            incoming_edges = edges.join(remaining.toDF("target"), "target", "left_semi")
            remaining = incoming_edges.select(col("source").alias("node"))
            level_dfs.append(remaining.withColumn("level", lit(depth)))
        levels = scratch.save(
            union_all(level_dfs).groupBy("node").agg(F.max("level").alias("level")),
            ended_last=count_if(col("level") == depth - 1),
        )
        if not scratch.metrics["ended_last"]:
            return levels.withColumn("level", nullif("level", lit(depth)))


def transitive_closure(edges: DataFrame) -> DataFrame:
    """Return every pair of nodes connected by a path, with the shortest path length as ``hops``.

    Columns other than ``source`` and ``target`` are edge labels, which must match along a path.
    Each iteration joins only the longest known paths to the closure, doubling the length covered.
    """
    key_columns = edges.columns
    label_columns = [name for name in key_columns if name not in ("source", "target")]
    scratch = ScratchTable()
    paths = edges.withColumn("hops", lit(1))
    max_hops = 1
    while True:
        closure = scratch.save(
            paths.groupBy(key_columns).agg(F.min("hops").alias("hops")),
            longest=count_if(col("hops") == max_hops),
        )
        if not scratch.metrics["longest"]:
            return closure
        longest_paths = closure.filter(col("hops") == max_hops).drop("hops")
        extended = longest_paths.withColumnRenamed("target", "middle").join(
            closure.withColumnRenamed("source", "middle"), [*label_columns, "middle"]
        )
        paths = closure.union(extended.select(*key_columns, col("hops") + max_hops))
        max_hops *= 2


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its component's minimum node, ``least``, omitting the minimum itself.

    Edges are undirected. They are contracted by the alternating large-star and small-star
    steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), which never
    add edges. Each node's minimum neighbor is aggregated and joined back, so no task has to hold
    all neighbors of a high-degree node.
    """
    scratch = ScratchTable()
    high = col("high")
    low = col("low")
    least = col("least")
    endpoints = (
        greatest("source", "target").alias("high"),
        F.least("source", "target").alias("low"),
    )
    stars = materialize(edges.select(*endpoints).filter(high != low).distinct())
    while True:
        min_by_low = stars.groupBy(high.alias("low")).agg(F.min(low).alias("least"))
        large_star = join_skewed(stars, min_by_low, "low", "left").select(
            high, coalesce(least, low).alias("low"), least.isNotNull().alias("moved")
        )
        min_by_high = large_star.groupBy(high).agg(F.min(low).alias("least"))
        small_star = join_skewed(large_star, min_by_high, "high").select(
            when(low == least, high).otherwise(low).alias("high"),
            least.alias("low"),
            (col("moved") | (low != least)).alias("moved"),
        )
        deduplicated = small_star.groupBy(high, low).agg(F.max("moved").alias("moved"))
        stars = scratch.save(deduplicated, moved=count_if("moved")).drop("moved")
        if not scratch.metrics["moved"]:
            return stars.toDF("node", "least")
