"""Extract table, column and key metadata from a multi-database catalog with one row per column.

``key_uses`` lists the constraints that a column is part of; see :data:`CATALOG_SCHEMA`.
"""

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_min,
    col,
    collect_list,
    collect_set,
    count,
    inline,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from graphlift.concurrency import run_concurrently
from graphlift.functions.literals import spark_type_to_xsd, sql_type_to_xsd
from graphlift.model import Database, ForeignKey, Table
from graphlift.operators.frames import create_local_df
from graphlift.operators.paths import dependency_levels
from graphlift.sources.tables import encode_column_names
from graphlift.storage.scratch import materialize
from graphlift.vocabulary import XSD_STRING

logger = logging.getLogger(__name__)

CATALOG_SCHEMA = """
    db_name string, db_type string, db_host string, table_schema string, table_name string,
    table_type string, column_name string, ordinal_position int, data_type string,
    is_nullable string,
    key_uses array<struct<
        constraint_name: string, constraint_type: string, key_position: int,
        ref_table: string, ref_column: string>>
"""

TABLE_KEY = ["db_name", "table_name"]


def base_columns(catalog: DataFrame) -> DataFrame:
    """Return the base table columns in each database's main schema, with an ``is_primary`` flag."""
    main_schema = when(col("db_type") == "mysql", col("db_name")).otherwise("public")
    in_scope = (col("table_type") == "BASE TABLE") & (
        col("table_schema") == main_schema
    )
    is_primary = array_contains("key_uses.constraint_type", "PRIMARY KEY").eqNullSafe(
        True
    )
    return catalog.filter(in_scope).withColumn("is_primary", is_primary)


def column_types(catalog: DataFrame) -> DataFrame:
    """Return each base column's nullability, primary key flag and XSD datatype."""
    return base_columns(catalog).select(
        *TABLE_KEY,
        "column_name",
        "data_type",
        (col("is_nullable") == "YES").alias("nullable"),
        "is_primary",
        sql_type_to_xsd(col("data_type")).alias("datatype"),
    )


def base_tables(catalog: DataFrame) -> DataFrame:
    """Return each base table with its identity columns: the primary key, or else all columns."""

    def collect_column_names(condition: Column) -> Column:
        entries = when(condition, struct("ordinal_position", "column_name"))
        return sort_array(collect_list(entries))["column_name"]

    tables = (
        base_columns(catalog)
        .groupBy(TABLE_KEY)
        .agg(
            count("*").alias("column_count"),
            collect_column_names(col("is_primary")).alias("primary"),
            collect_column_names(~col("is_primary")).alias("rest"),
        )
    )
    has_pk = size("primary") > 0
    return tables.select(
        *TABLE_KEY,
        "column_count",
        has_pk.alias("has_primary_key"),
        when(has_pk, col("primary")).otherwise(col("rest")).alias("identity_columns"),
        when(has_pk, col("rest")).otherwise(array()).alias("other_columns"),
    )


def foreign_key_columns(catalog: DataFrame) -> DataFrame:
    """Return one row per column of each foreign key, dropping entries with any null field."""
    constraints = inline(array_distinct("key_uses"))
    entries = base_columns(catalog).select(*TABLE_KEY, "column_name", constraints)
    return entries.filter(col("constraint_type") == "FOREIGN KEY").dropna()


def foreign_keys(catalog: DataFrame) -> DataFrame:
    """Return each foreign key's ordered column pairs and whether it references a primary key."""
    pair = struct("key_position", "ref_column", "column_name")
    keys = (
        foreign_key_columns(catalog)
        .groupBy(*TABLE_KEY, "constraint_name", "ref_table")
        .agg(sort_array(collect_list(pair)).alias("pairs"))
    )
    primary_keys = (
        base_columns(catalog)
        .filter("is_primary")
        .groupBy("db_name", col("table_name").alias("ref_table"))
        .agg(sort_array(collect_set("column_name")).alias("primary_key"))
    )
    referenced_cols = sort_array(array_distinct("pairs.ref_column"))
    return keys.join(primary_keys, ["db_name", "ref_table"], "left").select(
        *TABLE_KEY,
        "constraint_name",
        "ref_table",
        col("pairs.column_name").alias("own_columns"),
        col("pairs.ref_column").alias("ref_columns"),
        referenced_cols.eqNullSafe(col("primary_key")).alias("to_primary_key"),
    )


def load_order(catalog: DataFrame) -> DataFrame:
    """Assign each table a ``load_level`` higher than that of every other table it references.

    Tables that are part of a foreign key cycle, or depend on one, are marked ``blocked`` instead.
    """

    def to_node(table_col: str) -> Column:
        return struct("db_name", col(table_col).alias("table_name"))

    tables = (
        base_columns(catalog).select(to_node("table_name").alias("node")).distinct()
    )
    edges = materialize(
        foreign_key_columns(catalog)
        .filter(col("table_name") != col("ref_table"))
        .select(
            to_node("table_name").alias("source"), to_node("ref_table").alias("target")
        )
        .join(tables.toDF("target"), "target", "left_semi")
        .distinct()
    )
    parent_counts = edges.groupBy(col("source").alias("node")).count()
    levels = dependency_levels(tables, edges)
    return levels.join(parent_counts, "node", "left").select(
        "node.*",
        zeroifnull("count").alias("parent_count"),
        col("level").isNull().alias("blocked"),
        col("level").alias("load_level"),
    )


def open_database(
    catalog: DataFrame, db_name: str, read_table: Callable[[str], DataFrame]
) -> Database:
    """Build a database from its base tables in the catalog, loading rows with ``read_table``.

    Primary key columns keep their declared order, including in row IRIs. Only this database's
    table and key definitions are collected to the driver, where they are needed to build the plans.
    """
    db_catalog = catalog.filter(col("db_name") == db_name)
    pk_entries = F.filter(
        "key_uses", lambda entry: entry["constraint_type"] == "PRIMARY KEY"
    )
    position = struct(array_min(pk_entries["key_position"]), "ordinal_position")
    in_key_order = db_catalog.withColumn("ordinal_position", position)
    table_defs, fk_defs = run_concurrently(
        catalog.sparkSession,
        base_tables(in_key_order).collect,
        foreign_keys(db_catalog).collect,
    )
    columns = {
        row.table_name: row.identity_columns + row.other_columns for row in table_defs
    }
    valid_fks = {name: [] for name in columns}
    for row in sorted(fk_defs):
        key = ForeignKey(tuple(row.own_columns), row.ref_table, tuple(row.ref_columns))
        if set(key.ref_columns) <= set(columns.get(key.ref_table, ())):
            valid_fks[row.table_name].append(key)
        else:
            logger.warning(
                "ignoring %s of %s, whose target is unknown", key, row.table_name
            )
    tables = [
        Table(
            row.table_name,
            _select_columns(read_table(row.table_name), columns[row.table_name]),
            tuple(row.identity_columns) if row.has_primary_key else (),
            tuple(valid_fks[row.table_name]),
        )
        for row in sorted(table_defs)
    ]
    return Database(db_name, tuple(tables))


def _select_columns(df: DataFrame, names: list[str]) -> DataFrame:
    """Select the named columns, including those stored under an encoded name."""
    available = set(df.columns)
    resolved = (
        encoded if encoded in available else name
        for name, encoded in zip(names, encode_column_names(names))
    )
    return df.select(*map(quoted_column, resolved)).toDF(*names)


def describe(database: Database, db_host: str = "localhost") -> DataFrame:
    """Build the catalog of a database with declared keys, for its ontology and provenance."""
    rows = []
    for table in database:
        key_uses = {name: [] for name in table.types}
        for position, name in enumerate(table.primary_key, 1):
            key_uses[name].append(("pk", "PRIMARY KEY", position, None, None))
        for index, key in enumerate(table.foreign_keys, 1):
            for position, (name, ref_col) in enumerate(
                zip(key.columns, key.ref_columns), 1
            ):
                key_uses[name].append(
                    (f"fk_{index}", "FOREIGN KEY", position, key.ref_table, ref_col)
                )
        table_fields = (
            database.name,
            "spark",
            db_host,
            "public",
            table.name,
            "BASE TABLE",
        )
        for position, (name, data_type) in enumerate(table.types.items(), 1):
            is_text = spark_type_to_xsd(data_type) == XSD_STRING
            type_name = "text" if is_text else data_type.simpleString()
            nullable = "NO" if name in table.primary_key else "YES"
            rows.append(
                (*table_fields, name, position, type_name, nullable, key_uses[name])
            )
    return create_local_df(database.spark, rows, CATALOG_SCHEMA)


def quoted_column(column_name: str) -> str:
    """Quote a column name with backticks so that Spark interprets it literally."""
    return "`" + column_name.replace("`", "``") + "`"
