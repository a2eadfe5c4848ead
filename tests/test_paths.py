"""Test the iterative operators on random and edge-case graphs against pure Python references."""

import random
from collections import Counter
from unittest.mock import patch

import pytest

from graphlift import Database, ForeignKey, Table
from graphlift.operators import paths, references
from graphlift.operators.pagerank import pagerank
from graphlift.storage import scratch
from tests.examples import staff_database, trade_database
from tests.support import assert_rows, make_df, collect_rows, staged_writes

EDGES_SCHEMA = "source int, target int"


def random_edges(nodes: int, count: int) -> list[tuple[int, int]]:
    rng = random.Random(count)
    return sorted({(rng.randrange(nodes), rng.randrange(nodes)) for _ in range(count)})


def shuffled_chain(nodes: range) -> list[tuple[int, int]]:
    order = random.Random(1).sample(nodes, len(nodes))
    return list(zip(order, order[1:]))


def make_successor_map() -> dict[int, int | None]:
    """Build a long cycle with a longer tail of lower IDs, a long chain, and small random trees."""
    cycle, tail, chain = map(
        shuffled_chain, (range(200, 277), range(130), range(300, 400))
    )
    rng = random.Random(2)
    trees = {n: rng.choice([None, -1, n, *range(500, 560)]) for n in range(500, 560)}
    ends = {
        cycle[-1][1]: cycle[0][0],
        tail[-1][1]: 230,
        chain[-1][1]: None,
        600: 600,
        601: -1,
    }
    return dict(cycle + tail + chain) | trees | ends


def distances(seeds: dict, edges) -> dict:
    hops = dict(seeds)
    while updates := {
        b: hops[a] + 1
        for a, b in edges
        if a in hops and hops[a] + 1 < hops.get(b, 10**9)
    }:
        hops |= updates
    return hops


@pytest.mark.parametrize(
    ("direction", "single_target"), [(1, False), (1, True), (-1, False)]
)
def test_hop_distances_with_pointer_jumping(spark, direction, single_target):
    edges = [
        edge[::direction]
        for edge in make_successor_map().items()
        if edge[1] is not None
    ]
    seeds = {3: 0, 250: 40, 251: 0, 350: 2, 510: 0, 999: 7}
    seeds_df = make_df(spark, "node int, hops int", seeds.items())
    result_df = paths.hop_distances(
        seeds_df, make_df(spark, EDGES_SCHEMA, edges), True, single_target
    )
    assert_rows(result_df, distances(seeds, edges).items())


def test_hop_distances_terminates_without_extra_iteration(spark):
    seeds_df = make_df(spark, "node int, hops int", [(0, 0)])
    chain_df = make_df(spark, EDGES_SCHEMA, [(n, n + 1) for n in range(5)])
    with patch.object(
        scratch, "write_observed", wraps=scratch.write_observed
    ) as write_spy:
        assert_rows(paths.hop_distances(seeds_df, chain_df), [(n, n) for n in range(6)])
    assert write_spy.call_count == 2


def test_hop_distances_writes_only_newly_reached_nodes_per_iteration(spark):
    seeds = {0: 0} | dict.fromkeys(range(1_000, 1_500), 0)
    cycle = [(n, (n + 1) % 12) for n in range(12)]
    seeds_df = make_df(spark, "node int, hops int", seeds.items())
    with staged_writes() as writes:
        result_df = paths.hop_distances(
            seeds_df, make_df(spark, EDGES_SCHEMA, cycle), True, True
        )
    assert_rows(result_df, distances(seeds, cycle).items())
    assert [write.rows for write in writes] == [504, 3, 3, 2]


def test_hop_distances_without_seeds_returns_no_rows(spark):
    seeds_df = make_df(spark, "node int, hops int")
    assert_rows(
        paths.hop_distances(
            seeds_df, make_df(spark, EDGES_SCHEMA, [(1, 2)]), True, True
        ),
        [],
    )


def test_hop_distances_on_branching_graph(spark):
    edges = random_edges(60, 100)
    seeds = {0: 0, 1: 5, 2: 0}
    seeds_df = make_df(spark, "node int, hops int", seeds.items())
    result_df = paths.hop_distances(seeds_df, make_df(spark, EDGES_SCHEMA, edges))
    assert_rows(result_df, distances(seeds, edges).items())


def test_classifies_chain_endings_as_root_dangling_or_cycle(spark):
    successors, expected = make_successor_map(), []
    for start in successors:
        path = [start]
        while (
            next_node := successors[path[-1]]
        ) in successors and next_node not in path:
            path.append(next_node)
        if next_node in path:
            expected.append(
                (
                    start,
                    "cycle",
                    min(path[path.index(next_node) :]),
                    path.index(next_node),
                )
            )
        else:
            ending = "root" if next_node is None else "dangling"
            expected.append((start, ending, path[-1], len(path) - 1))
    df = make_df(spark, "id bigint, boss bigint", successors.items())
    assert_rows(references.resolve_chain_endings(df, "id", "boss"), expected)


def test_dependency_levels(spark):
    edges = [(n + 1, n) for n in range(9)] + [(9, 0)]
    edges += [(20, 21), (21, 20), (21, 3), (22, 21), (22, 0)]
    nodes = make_df(spark, "node int", [(n,) for n in [*range(10), 20, 21, 22, 30]])
    expected = [
        *((n, n) for n in range(10)),
        (20, None),
        (21, None),
        (22, None),
        (30, 0),
    ]
    assert_rows(
        paths.dependency_levels(nodes, make_df(spark, EDGES_SCHEMA, edges)), expected
    )


def test_transitive_closure_is_computed_per_label(spark):
    graphs = {"a": random_edges(25, 40), "b": shuffled_chain(range(20))}
    labelled = [(label, *edge) for label, edges in graphs.items() for edge in edges * 2]
    expected = [
        (label, source, target, hops)
        for label, edges in graphs.items()
        for source in range(25)
        for target, hops in distances(
            {b: 1 for a, b in edges if a == source}, edges
        ).items()
    ]
    assert_rows(
        paths.transitive_closure(make_df(spark, f"p string, {EDGES_SCHEMA}", labelled)),
        expected,
    )


def test_connected_components_on_chain_and_star_graphs(spark):
    edges = random_edges(80, 50) + shuffled_chain(range(100, 170))
    edges += [(299, n) for n in range(200, 299)]
    undirected_edges = edges + [edge[::-1] for edge in edges]
    component_ids = {}
    for node in sorted({a for a, _ in undirected_edges}):
        if node not in component_ids:
            component_ids |= dict.fromkeys(distances({node: 0}, undirected_edges), node)
    expected = [pair for pair in component_ids.items() if pair[0] != pair[1]]
    assert_rows(
        paths.connected_components(make_df(spark, EDGES_SCHEMA, edges)), expected
    )


@pytest.mark.parametrize("iterations", [0, 7])
def test_pagerank_matches_reference_implementation(spark, iterations):
    edges = random_edges(30, 45)
    out_degrees = Counter(a for a, _ in edges)
    nodes = {node for edge in edges for node in edge}
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_share = sum(scores[node] for node in nodes - out_degrees.keys()) / len(
            nodes
        )
        contribs = {
            n: sum(scores[a] / out_degrees[a] for a, b in edges if b == n)
            for n in nodes
        }
        scores = {
            n: 0.15 / len(nodes) + 0.85 * (contribs[n] + dangling_share) for n in nodes
        }
    result_df = pagerank(make_df(spark, EDGES_SCHEMA, edges), iterations=iterations)
    assert dict(collect_rows(result_df)) == pytest.approx(scores, rel=1e-12)


@pytest.mark.parametrize(
    "operator",
    [
        paths.transitive_closure,
        paths.connected_components,
        paths.ring_members,
        pagerank,
    ],
)
def test_empty_graph_returns_no_rows(spark, operator):
    assert_rows(operator(make_df(spark, EDGES_SCHEMA)), [])


def test_fragment_includes_referenced_rows(spark):
    assert_rows(
        references.take_fragment(trade_database(spark), 1).members.select(
            "iri", "hops"
        ),
        [
            ("i:product_order/no=1", 0),
            ("i:product/category=1;id=1", 0),
            ("i:product/category=2;id=1", 1),
            ("i:customer/id=1", 0),
            ("i:customer/id=2", 1),
        ],
    )


def test_take_fragment_terminates_on_cycle(spark):
    fragment = references.take_fragment(
        staff_database(spark, [(1, 2), (2, 3), (3, 1), (4, 1)]), 1
    )
    assert_rows(fragment.database["employee"].rows, [(1, 2), (2, 3), (3, 1)])


def test_closures_follow_long_composite_key_chain_in_both_directions(spark):
    chain = [(1, n, 1, n + 1) for n in range(60)]
    df = make_df(spark, "a int, b bigint, up_a bigint, up_b int", chain)
    table = Table("t", df, ("a", "b"), (ForeignKey(("up_a", "up_b"), "t", ("a", "b")),))
    database = Database("d", (table,))
    seeds = {"t": table.cells.filter(table.cell("b") == 5)}
    ancestors = [(f"i:t/a=1;b={n}", "t", n - 5) for n in range(5, 60)]
    assert_rows(references.referenced_closure(database, seeds), ancestors)
    descendants = [(f"i:t/a=1;b={n}", "t", 5 - n) for n in range(6)]
    assert_rows(references.cascade_closure(database, seeds), descendants)


def test_closures_handle_circular_foreign_keys(spark):
    def make_table(name, rows, *targets):
        keys = tuple(
            ForeignKey((f"ref{n}",), target, ("id",))
            for n, target in enumerate(targets)
        )
        return Table(
            name, make_df(spark, "id int, ref0 int, ref1 int", rows), ("id",), keys
        )

    people = make_table(
        "person", [(1, 1, 2), (2, 2, None), (3, 1, None), (4, 9, 3)], "team", "person"
    )
    database = Database(
        "d", (people, make_table("team", [(1, 3), (2, 2), (3, 4)], "person"))
    )
    seeds = {"person": people.cells.filter(people.cell("id") == 3)}
    referenced = [("i:person/id=3", "person", 0), ("i:team/id=1", "team", 1)]
    assert_rows(references.referenced_closure(database, seeds), referenced)
    dependents = [("i:person/id=4", "person", 1), ("i:person/id=1", "person", 2)]
    assert_rows(
        references.cascade_closure(database, seeds),
        [*referenced, *dependents, ("i:team/id=3", "team", 2)],
    )
