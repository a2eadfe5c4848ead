"""Lift relational rows to triples: a type per row, a literal per cell and an edge per foreign key.

Types and literals are a projection of the table scan. Each edge property needs one join on key
columns only. Both sides come directly from a shuffle, so Spark can split skewed partitions.
The triples are distinct by construction and need no shuffle for deduplication.
"""

from collections import defaultdict
from collections.abc import Sequence
from functools import partial, reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    bool_or,
    broadcast,
    col,
    collect_set,
    count,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import IntegralType, StringType

from graphlift.concurrency import run_concurrently
from graphlift.functions.iris import KeyPart, keyed_row_iri
from graphlift.functions.literals import spark_type_to_xsd, is_empty_value, lexical_form
from graphlift.model import Database, ForeignKey, Table
from graphlift.operators.frames import BROADCAST_ROWS, union_all
from graphlift.operators.triples import Template, TripleMap, maps_to_triples
from graphlift.storage.scratch import ScratchTable
from graphlift.vocabulary import RDF_TYPE, class_iri, column_property, link_property


class Link(NamedTuple):
    """The foreign keys of one table that share a target, and therefore a property."""

    child: Table
    parent: Table
    keys: Sequence[ForeignKey]

    @property
    def ref_columns(self) -> tuple[str, ...]:
        """The parent columns referenced by the foreign keys."""
        return self.keys[0].ref_columns

    @property
    def is_to_one(self) -> bool:
        """Whether the parent's primary key guarantees that a key matches at most one row."""
        return bool(self.parent.primary_key) and {*self.parent.primary_key} <= {
            *self.ref_columns
        }

    @property
    def predicate(self) -> str:
        """The property of the link's edges."""
        return link_property(self.parent.name, self.ref_columns)

    @property
    def key_names(self) -> list[str]:
        """The join key column names, used on both sides of a join."""
        return [f"key{position}" for position in range(len(self.ref_columns))]


def get_table_links(database: Database, table: Table) -> list[Link]:
    """Group a table's foreign keys into one link per target."""
    keys_by_target = defaultdict(list)
    for key in table.foreign_keys:
        keys_by_target[key.ref_table, key.ref_columns].append(key)
    return [
        Link(table, database[parent], keys)
        for (parent, _), keys in keys_by_target.items()
    ]


def get_all_links(database: Database) -> list[Link]:
    """Return the links of every table."""
    return [link for table in database for link in get_table_links(database, table)]


def key_parts(table: Table, columns: Sequence[str]) -> list[Column]:
    """Return the key columns, aliased to match :attr:`Link.key_names`."""
    return [
        table.cell(name).alias(f"key{position}")
        for position, name in enumerate(columns)
    ]


def link_values(link: Link, sparse: bool = False) -> DataFrame:
    """Return the distinct foreign key values per entity ``s``, with their source ``via_columns``."""
    child = link.child
    key_structs = [struct(*key_parts(child, key.columns)) for key in link.keys]
    if len(key_structs) == 1:
        key_values = child.entities.select("iri", key_structs[0].alias("key"))
        via_columns = lit(sorted(set(link.keys[0].columns)))
    else:
        key_values = child.entities.select(
            "*", explode(array_distinct(array(key_structs))).alias("key")
        )
        column_matches = [
            when(col("key") == key_struct, name)
            for key, key_struct in zip(link.keys, key_structs)
            for name in key.columns
        ]
        source_columns = array_except(
            array(column_matches), array(lit(None).cast("string"))
        )
        via_columns = sort_array(source_columns)
    key_values = key_values.select(
        col("iri").alias("s"), "key.*", via_columns.alias("via_columns")
    )
    return filter_valid_keys(key_values, link, sparse)


def filter_valid_keys(df: DataFrame, link: Link, sparse: bool) -> DataFrame:
    """Drop rows where any key column is null or, if ``sparse``, zero, false or empty."""
    for name in link.key_names:
        df = df.filter(col(name).isNotNull())
        if sparse:
            df = df.filter(~is_empty_value(col(name), df.schema[name].dataType))
    return df


def link_targets(link: Link) -> DataFrame:
    """Return the parent entities ``o`` with their join keys."""
    parent = link.parent
    return parent.entities.select(
        *key_parts(parent, link.ref_columns), col("iri").alias("o")
    )


def link_edges(link: Link, sparse: bool = False) -> DataFrame:
    """Return a link's distinct ``s, p, o`` edges to existing targets, with their ``via_columns``."""
    resolved = link_values(link, sparse).join(link_targets(link), link.key_names)
    return resolved.select("s", lit(link.predicate).alias("p"), "o", "via_columns")


def _literal_map(table: Table, sparse: bool, df: DataFrame | None = None) -> TripleMap:
    """Build the literal triple map. If given, ``df`` replaces the entities and keeps its columns."""
    subject = col("iri")
    text_columns = []
    templates = []
    for position, (name, data_type) in enumerate(table.types.items()):
        value, alias = table.cell(name), f"text{position}"
        text = lexical_form(value, data_type)
        if sparse:
            text = when(~is_empty_value(value, data_type), text)
        text_columns.append(text.alias(alias))
        predicate = column_property(table.name, name)
        templates.append(
            Template(subject, predicate, col(alias), spark_type_to_xsd(data_type))
        )
    projected = (
        table.entities.select(subject, *text_columns)
        if df is None
        else df.select("*", *text_columns)
    )
    return TripleMap(projected, templates)


def _row_map(table: Table, sparse: bool, df: DataFrame | None = None) -> TripleMap:
    df, templates = _literal_map(table, sparse, df)
    return TripleMap(
        df, [Template(templates[0].s, RDF_TYPE, class_iri(table.name)), *templates]
    )


def _edge_map(link: Link, sparse: bool) -> TripleMap:
    return TripleMap(
        link_edges(link, sparse), [Template(col("s"), link.predicate, col("o"))]
    )


def _row_map_with_edges(table: Table, links: Sequence[Link], sparse: bool) -> TripleMap:
    """Resolve and aggregate edges using only key columns, then join them to the row map."""
    df, templates = _row_map(table, sparse)
    if not links:
        return TripleMap(df, templates)
    edges = union_all(
        link_edges(link, sparse).select("s", lit(link_index).alias("link_no"), "o")
        for link_index, link in enumerate(links)
    )
    target_arrays, edge_templates = [], []
    for link_index, link in enumerate(links):
        targets = collect_set(when(col("link_no") == link_index, col("o")))
        target_arrays.append(sort_array(targets).alias(f"targets{link_index}"))
        objects = (
            get(f"targets{link_index}", position) for position in range(len(link.keys))
        )
        edge_templates += [
            Template(templates[0].s, link.predicate, obj) for obj in objects
        ]
    targets_by_entity = edges.groupBy(col("s").alias("iri")).agg(*target_arrays)
    return TripleMap(
        df.join(targets_by_entity, "iri", "left"), [*templates, *edge_templates]
    )


def entity_maps(database: Database, sparse: bool = False) -> list[TripleMap]:
    """Build maps equivalent to :func:`instance_maps` that emit each entity's triples from one row.

    Only links to non-primary-key columns get separate maps, as their fan-out is unbounded.
    """
    maps = []
    for table in database:
        links = get_table_links(database, table)
        maps.append(
            _row_map_with_edges(
                table, [link for link in links if link.is_to_one], sparse
            )
        )
        maps += [_edge_map(link, sparse) for link in links if not link.is_to_one]
    return maps


def _can_derive_target_iri(link: Link) -> bool:
    """Return whether the referenced row's IRI can be derived from the foreign key values alone."""
    type_pairs = (
        (link.child.types[name], link.parent.types[ref_name])
        for key in link.keys
        for name, ref_name in zip(key.columns, key.ref_columns)
    )
    return sorted(link.ref_columns) == sorted(link.parent.primary_key) and all(
        pair == (StringType(), StringType())
        or all(isinstance(data_type, IntegralType) for data_type in pair)
        for pair in type_pairs
    )


def _get_broadcastable_dangling_keys(link: Link, sparse: bool) -> DataFrame | None:
    """Return the foreign key values that match no parent row.

    Return None if there are too many to broadcast, if target IRIs cannot be derived from the keys,
    or if any key matches multiple parent rows.
    """
    if not _can_derive_target_iri(link):
        return None
    child_keys = union_all(
        link.child.cells.select(key_parts(link.child, key.columns)) for key in link.keys
    )
    parent_keys = link.parent.cells.select(key_parts(link.parent, link.ref_columns))
    all_keys = union_all(
        [
            filter_valid_keys(child_keys, link, sparse),
            parent_keys.withColumn("held", lit(True)),
        ]
    )
    match_counts = all_keys.groupBy(link.key_names).agg(
        count("held").alias("targets"), bool_or(isnull("held")).alias("used")
    )
    scratch_table = ScratchTable()
    unresolved_keys = scratch_table.save(
        match_counts.filter(col("used") & (col("targets") != 1)),
        size=count("targets"),
        repeated=F.max("targets"),
    )
    if (
        scratch_table.metrics["repeated"]
        or scratch_table.metrics["size"] > BROADCAST_ROWS
    ):
        return None
    return unresolved_keys.select(link.key_names)


def _row_map_with_inline_edges(
    table: Table, links: Sequence[tuple[Link, DataFrame]], sparse: bool
) -> TripleMap:
    """Build a row map that derives target IRIs directly from foreign key values.

    ``links`` pairs each link with its dangling keys, which produce no edges.
    """
    df, predicates_by_alias = table.distinct_rows, {}
    for link, dangling_keys in links:
        previous_targets = []
        for key in link.keys:
            alias, cells = f"target{len(predicates_by_alias)}", [
                table.cell(name) for name in key.columns
            ]
            dangling_columns = [f"{alias}_{name}" for name in link.key_names]
            join_conditions = [
                cell == col(name) for cell, name in zip(cells, dangling_columns)
            ]
            parts = {
                ref_name: KeyPart(ref_name, table.cell(name), table.types[name])
                for name, ref_name in zip(key.columns, key.ref_columns)
            }
            target_iri = keyed_row_iri(
                link.parent.name, [parts[name] for name in link.parent.primary_key]
            )
            edge_conditions = [isnull(dangling_columns[0]), *map(isnotnull, cells)]
            edge_conditions += [
                ~target_iri.eqNullSafe(previous) for previous in previous_targets
            ]
            if sparse:
                edge_conditions += [
                    ~is_empty_value(part.value, part.data_type)
                    for part in parts.values()
                ]
            joined = df.join(
                broadcast(dangling_keys.toDF(*dangling_columns)),
                join_conditions,
                "left",
            )
            df = joined.withColumn(
                alias, when(reduce(and_, edge_conditions), target_iri)
            ).drop(*dangling_columns)
            previous_targets.append(col(alias))
            predicates_by_alias[alias] = link.predicate
    df, templates = _row_map(table, sparse, df)
    edge_templates = (
        Template(templates[0].s, p, col(alias))
        for alias, p in predicates_by_alias.items()
    )
    return TripleMap(df, [*templates, *edge_templates])


def inline_edge_maps(database: Database, sparse: bool = False) -> list[TripleMap]:
    """Build maps equivalent to :func:`instance_maps` that emit edges map-side where possible.

    A foreign key to a primary key determines its target's IRI, so only the target's existence
    needs checking. That check runs eagerly on the distinct keys. If there are few dangling keys,
    they are broadcast to avoid shuffling the rows. Other links fall back to the regular join.
    """
    maps = []
    for table in database:
        links = get_table_links(database, table)
        key_checks = (
            partial(_get_broadcastable_dangling_keys, link, sparse) for link in links
        )
        link_results = list(zip(links, run_concurrently(database.spark, *key_checks)))
        inline_links = [
            (link, dangling_keys)
            for link, dangling_keys in link_results
            if dangling_keys is not None
        ]
        maps.append(_row_map_with_inline_edges(table, inline_links, sparse))
        maps += [
            _edge_map(link, sparse)
            for link, dangling_keys in link_results
            if dangling_keys is None
        ]
    return maps


def table_maps(
    database: Database, table: Table, sparse: bool = False
) -> list[TripleMap]:
    """Build one triple map for a table's types and literals, and one for each of its links."""
    edge_maps = (_edge_map(link, sparse) for link in get_table_links(database, table))
    return [_row_map(table, sparse), *edge_maps]


def instance_maps(database: Database, sparse: bool = False) -> list[TripleMap]:
    """Build the triple maps for every table in a database."""
    return [
        triple_map
        for table in database
        for triple_map in table_maps(database, table, sparse)
    ]


def literal_triples(table: Table, sparse: bool = False) -> DataFrame:
    """Return a typed literal per non-null cell. ``sparse`` also skips zero, false and empty cells."""
    return maps_to_triples([_literal_map(table, sparse)])


def lift_table(database: Database, table: Table, sparse: bool = False) -> DataFrame:
    """Convert a table's rows to triples. A table with a primary key may be a stream."""
    return maps_to_triples(table_maps(database, table, sparse))


def lift_database(database: Database, sparse: bool = False) -> DataFrame:
    """Convert a database to its instance graph."""
    return maps_to_triples(instance_maps(database, sparse))
