"""Foreign key traversal: lookups, dangling references, closures, cascades and fragments."""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from graphlib import CycleError, TopologicalSorter
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from graphlift.functions.iris import KeyPart, keyed_row_iri
from graphlift.model import Database, Table
from graphlift.operators.frames import (
    join_skewed,
    create_local_df,
    filter_join_null_safe,
    filter_by_batch_keys,
    union_all,
)
from graphlift.operators.lift import Link, get_all_links, key_parts, link_targets
from graphlift.operators.paths import hop_distances, ring_members, find_terminal_nodes
from graphlift.storage.scratch import AppendOnlyScratchTable, materialize

DEFAULT_FRAGMENT_SIZE = 10_000

_UNRESOLVED_SCHEMA = """
    table_name string, fk_columns string, missing_iri string, referencing_rows bigint
"""


def filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``df`` that match a row of ``keys`` on all columns of ``keys``."""
    return filter_by_batch_keys(df, keys, keys.columns).to(df.schema)


def find_unresolved_references(database: Database) -> DataFrame:
    """Report the missing row's IRI and the referencing row count per dangling foreign key value."""
    reports = []
    for table in database:
        for key in table.foreign_keys:
            link = Link(table, database[key.ref_table], [key])
            values = table.named_rows.select(key_parts(table, key.columns)).dropna()
            counts = values.groupBy(link.key_names).count()
            parts = [
                KeyPart(ref_column, col(name), table.types[column])
                for name, column, ref_column in zip(
                    link.key_names, key.columns, key.ref_columns
                )
            ]
            reports.append(
                counts.join(link_targets(link), link.key_names, "left_anti").select(
                    lit(table.name).alias("table_name"),
                    lit(",".join(key.columns)).alias("fk_columns"),
                    keyed_row_iri(key.ref_table, parts).alias("missing_iri"),
                    col("count").alias("referencing_rows"),
                )
            )
    return union_all(
        reports or [create_local_df(database.spark, [], _UNRESOLVED_SCHEMA)]
    )


class _LinkEndpoint(NamedTuple):
    """One side of a link: a table and the column tuples that serve as its join keys."""

    table: Table
    keys: Sequence[tuple[str, ...]]

    def by_key(self, df: DataFrame) -> DataFrame:
        """Return each row once per join key, adding the key columns as ``key0``, ``key1``, etc."""
        keys = [key_parts(self.table, columns) for columns in self.keys]
        if len(keys) == 1:
            return df.select("*", *keys[0])
        return df.select("*", inline(array([struct(*parts) for parts in keys])))


class _TraversalStep(NamedTuple):
    """A foreign key join from a source table to a target table, which may be the same table."""

    source: _LinkEndpoint
    target: _LinkEndpoint
    to_parent: bool

    def follow(self, reached: DataFrame) -> DataFrame:
        """Return the target rows linked to ``reached``, deduplicating its keys before the join."""
        key_names = [f"key{position}" for position in range(len(self.source.keys[0]))]
        source_keys = (
            self.source.by_key(reached)
            .groupBy(key_names)
            .agg((F.min("hops") + 1).alias("hops"))
        )
        return join_skewed(
            self.target.by_key(self.target.table.cells), source_keys, key_names
        )


def referenced_closure(database: Database, seeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return the seed rows and all rows they transitively reference.

    The result has ``iri``, ``table_name`` and the minimum ``hops``. ``seeds`` maps table names to
    subsets of their :attr:`~graphlift.model.Table.cells`. Tables are joined only to the typed keys
    reached so far, and IRIs are built only for reached rows.
    """
    return _build_members(database, _compute_closure(database, seeds, to_parent=True))


def cascade_closure(database: Database, seeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return the rows a cascading delete would remove; the reverse of :func:`referenced_closure`."""
    return _build_members(database, _compute_closure(database, seeds, to_parent=False))


def _build_members(database: Database, reached: Mapping[str, DataFrame]) -> DataFrame:
    return union_all(
        df.select(
            database[name].iri.alias("iri"), lit(name).alias("table_name"), "hops"
        )
        for name, df in reached.items()
    )


def _build_traversal_steps(
    database: Database, to_parent: bool
) -> Iterator[_TraversalStep]:
    for link in get_all_links(database):
        child = _LinkEndpoint(link.child, [key.columns for key in link.keys])
        parent = _LinkEndpoint(link.parent, [link.ref_columns])
        yield (
            _TraversalStep(child, parent, True)
            if to_parent
            else _TraversalStep(parent, child, False)
        )


def _compute_closure(
    database: Database, seeds: Mapping[str, DataFrame], to_parent: bool
) -> dict[str, DataFrame]:
    """Visit the tables in topological order, iterating only among those that form a cycle."""
    steps = list(_build_traversal_steps(database, to_parent))
    reached = {}
    required_columns = {table.name: dict.fromkeys(table.identity) for table in database}
    for source, _, _ in steps:
        required_columns[source.table.name] |= dict.fromkeys(chain(*source.keys))
    cells = {
        name: list(map(database[name].cell, columns))
        for name, columns in required_columns.items()
    }

    for component in _topological_components(seeds, steps):
        candidates = defaultdict(list)
        for name in component & seeds.keys():
            candidates[name].append(seeds[name].withColumn("hops", lit(0)))
        incoming_steps = [step for step in steps if step.target.table.name in component]
        _add_candidates(candidates, incoming_steps, reached)
        internal_steps = [
            step for step in incoming_steps if step.source.table.name in component
        ]
        if (
            candidates
            and len(internal_steps) == 1
            and _is_single_self_reference(internal_steps[0])
        ):
            (name,) = component
            chain_rows = _walk_chains(
                internal_steps[0], _relax_until_converged(candidates, [], cells)[name]
            )
            reached[name] = materialize(chain_rows.select(*cells[name], "hops"))
        else:
            reached |= _relax_until_converged(candidates, internal_steps, cells)
    return reached


def _add_candidates(
    candidates: Mapping[str, list[DataFrame]],
    steps: Iterable[_TraversalStep],
    reached: Mapping[str, DataFrame],
) -> None:
    for step in steps:
        if step.source.table.name in reached:
            candidates[step.target.table.name].append(
                step.follow(reached[step.source.table.name])
            )


def _relax_until_converged(
    candidates: Mapping[str, list[DataFrame]],
    steps: Sequence[_TraversalStep],
    cells: Mapping[str, list[Column]],
) -> dict[str, DataFrame]:
    """Follow ``steps`` from the candidates until convergence, keeping each row's minimum ``hops``.

    Each iteration writes only rows that are new or reached by a shorter path.
    """

    def aggregate_min_hops(name: str, rows: DataFrame) -> DataFrame:
        return rows.groupBy(cells[name]).agg(F.min("hops").alias("hops"))

    visited = defaultdict(AppendOnlyScratchTable)
    iterations = Counter()
    while candidates:
        frontier = {}
        for name, dfs in candidates.items():
            rows = aggregate_min_hops(
                name, union_all(df.select(*cells[name], "hops") for df in dfs)
            )
            if iterations[name]:
                rows = _filter_improved_rows(materialize(rows), visited[name].read())
            new_rows = visited[name].add(rows, size=count("hops"))
            iterations[name] += 1
            if visited[name].metrics["size"]:
                frontier[name] = new_rows
        candidates = defaultdict(list)
        _add_candidates(candidates, steps, frontier)
    return {
        name: (
            scratch.read()
            if iterations[name] == 1
            else materialize(aggregate_min_hops(name, scratch.read()))
        )
        for name, scratch in visited.items()
    }


def _filter_improved_rows(candidates: DataFrame, visited: DataFrame) -> DataFrame:
    """Return candidates that are new or have fewer ``hops``, avoiding a shuffle of ``visited``."""
    key_columns = candidates.drop("hops").columns
    previous = filter_join_null_safe(
        visited, candidates, key_columns, "left_semi"
    ).withColumnRenamed("hops", "before")
    grouped = union_all([candidates, previous]).groupBy(key_columns)
    distances = grouped.agg(
        F.min("hops").alias("hops"), F.min("before").alias("before")
    )
    return distances.filter(isnull("before") | (col("hops") < col("before"))).drop(
        "before"
    )


def _is_single_self_reference(step: _TraversalStep) -> bool:
    """Return whether a self-referencing step uses a single foreign key to the primary key."""
    child, parent = (
        (step.source, step.target) if step.to_parent else (step.target, step.source)
    )
    return len(child.keys) == 1 and parent.keys[0] == parent.table.primary_key


def _walk_chains(step: _TraversalStep, seeds: DataFrame) -> DataFrame:
    """Return the rows reachable from ``seeds`` through a self-referencing foreign key.

    Each row holds both endpoints of its edge, so chains of any length need only the key columns.
    """
    table = step.source.table

    def build_node_key(columns: Sequence[str]) -> Column:
        key_types = (table.types[name] for name in table.primary_key)
        parts = [
            table.cell(name).try_cast(data_type)
            for name, data_type in zip(columns, key_types)
        ]
        fields = (part.alias(f"key{position}") for position, part in enumerate(parts))
        return struct(*fields) if len(parts) > 1 else parts[0]

    # Traversal enters a row through the step's target columns and exits through its source columns.
    edges = table.cells.select(
        build_node_key(*step.target.keys), build_node_key(*step.source.keys)
    )
    distances = hop_distances(
        seeds.select(build_node_key(table.primary_key).alias("node"), "hops"),
        materialize(edges.toDF("source", "target").dropna()),
        unbranched=True,
        single_target=step.to_parent,
    )
    return table.cells.join(distances, build_node_key(table.primary_key) == col("node"))


def _topological_components(
    tables: Iterable[str], steps: Sequence[_TraversalStep]
) -> list[frozenset[str]]:
    """Return the strongly connected components of the table graph in topological order."""
    edges = [(step.source.table.name, step.target.table.name) for step in steps]
    names = {*tables, *chain(*edges)}
    component_by_table = {name: frozenset([name]) for name in sorted(names)}
    while True:
        predecessors = {component: set() for component in component_by_table.values()}
        for source, target in edges:
            if source not in component_by_table[target]:
                predecessors[component_by_table[target]].add(component_by_table[source])
        try:
            return list(TopologicalSorter(predecessors).static_order())
        except CycleError as error:
            merged = frozenset().union(*error.args[1])
            component_by_table.update(dict.fromkeys(merged, merged))


class Fragment(NamedTuple):
    """A database subset and its ``members``, in the format of :func:`referenced_closure`."""

    database: Database
    members: DataFrame


def take_fragment(database: Database, size: int = DEFAULT_FRAGMENT_SIZE) -> Fragment:
    """Return each table's first ``size`` rows by key, plus all rows they transitively reference."""
    seeds = {table.name: _take_lowest_key_rows(table, size) for table in database}
    reached = _compute_closure(database, seeds, to_parent=True)
    tables = tuple(table.restricted_to(reached[table.name]) for table in database)
    return Fragment(Database(database.name, tables), _build_members(database, reached))


def _take_lowest_key_rows(table: Table, size: int) -> DataFrame:
    sort_columns = [table.cell(name) for name in table.primary_key] or ["iri"]
    return table.entities.orderBy(sort_columns).limit(size)


def resolve_chain_endings(df: DataFrame, key_column: str, fk_column: str) -> DataFrame:
    """Follow a self-referencing foreign key from every row to the end of its chain.

    ``ending`` is ``root`` or ``dangling``, with the last row's key as ``end_id``, or ``cycle``,
    with the cycle's minimum key. ``hops`` is the distance to the last row or the cycle's entry.
    """
    nodes = df.select(col(key_column).alias("node"), col(fk_column).alias("pointer"))
    existing_keys = nodes.select(col("node").alias("target"))
    pointers = materialize(
        nodes.join(existing_keys, col("pointer") == col("target"), "left")
    )
    cycle_nodes = ring_members(
        pointers.select(col("node").alias("source"), "target").dropna()
    )
    ending = (
        when(col("lowest").isNotNull(), "cycle")
        .when(col("pointer").isNull(), "root")
        .when(col("target").isNull(), "dangling")
    )
    classified = pointers.join(cycle_nodes, "node", "left").withColumn("ending", ending)
    has_next = col("ending").isNull()
    paths = find_terminal_nodes(
        classified.select("node", when(has_next, col("target")).alias("target"))
    )
    terminal_nodes = classified.filter(~has_next).select(
        col("node").alias("end"), "ending", coalesce("lowest", "node").alias("end_id")
    )
    return join_skewed(paths, terminal_nodes, "end").select(
        col("node").alias(key_column), "ending", "end_id", "hops"
    )
