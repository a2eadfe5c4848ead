"""Database profiling before a lift: missing values, graph size and candidate foreign keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count_if,
    create_map,
    explode,
    inline,
    lit,
    struct,
)
from pyspark.sql.types import IntegralType

from graphlift.functions.literals import is_empty_value
from graphlift.model import Database, Table
from graphlift.operators.frames import with_optimizer_barrier, union_all
from graphlift.operators.lift import link_targets, link_values, get_table_links

PROVENANCE_TRIPLES_PER_CELL = 4


def missing_cells(table: Table) -> DataFrame:
    """Count the entities with null, empty and populated values per column in a single scan."""
    column_counts = [
        struct(
            lit(name).alias("column_name"),
            F.count(table.cell(name)).alias("filled"),
            count_if(is_empty_value(table.cell(name), data_type)).alias("empty_cells"),
        )
        for name, data_type in table.types.items()
    ]
    totals = table.entities.agg(
        F.count("*").alias("entities"), array(column_counts).alias("counts")
    )
    return totals.select("entities", inline("counts")).select(
        lit(table.name).alias("table_name"),
        "column_name",
        "entities",
        (col("entities") - col("filled")).alias("null_cells"),
        "empty_cells",
        (col("filled") - col("empty_cells")).alias("kept_cells"),
    )


def estimate_triple_counts(database: Database) -> DataFrame:
    """Estimate each table's triple count from its cell and key counts, without lifting it.

    Foreign key values are aggregated before the join, so only distinct keys are shuffled.
    """
    table_counts = []
    for table in database:
        non_null_counts = array([F.count(table.cell(name)) for name in table.types])
        literal_count = aggregate(
            non_null_counts, lit(0).cast("bigint"), lambda total, count: total + count
        )
        partial_counts = [
            table.rows.agg(F.count("*").alias("source_rows"), lit(0).alias("edges")),
            table.entities.agg(
                F.count("*").alias("types"), literal_count.alias("literals")
            ),
        ]
        for link in get_table_links(database, table):
            key_counts = (
                link_values(link)
                .groupBy(link.key_names)
                .agg(F.count("*").alias("edges"))
            )
            partial_counts.append(
                key_counts.join(link_targets(link), link.key_names, "left_semi").select(
                    "edges"
                )
            )
        table_counts.append(
            union_all(partial_counts).withColumn("table_name", lit(table.name))
        )
    return (
        union_all(table_counts)
        .groupBy("table_name")
        .agg(
            F.sum("source_rows").alias("source_rows"),
            (F.sum("types") + F.sum("literals") + F.sum("edges")).alias(
                "instance_triples"
            ),
            (F.sum("literals") * PROVENANCE_TRIPLES_PER_CELL).alias(
                "cell_prov_triples"
            ),
        )
    )


def discover_foreign_keys(database: Database, min_percent: int = 95) -> DataFrame:
    """Match integer columns to integer primary keys that contain nearly all their distinct values.

    ``coverage`` is the fraction of primary key values referenced. It is low when a column matches
    only because it holds small numbers. Values are deduplicated first, so each joins to at most
    one row per primary key regardless of its frequency.
    """
    candidate_columns = ["table_name", "column_name"]
    key_dfs = []
    candidate_dfs = []
    for table in database:
        int_columns = [
            name
            for name, data_type in table.types.items()
            if isinstance(data_type, IntegralType)
        ]
        has_single_int_key = (
            len(table.primary_key) == 1 and table.primary_key[0] in int_columns
        )
        candidate_dfs.append(_unpivot_columns(table, int_columns))
        key_dfs.append(
            _unpivot_columns(table, table.primary_key if has_single_int_key else [])
        )
    values = with_optimizer_barrier(
        union_all(candidate_dfs).distinct(), [*candidate_columns, "value"]
    )
    key_values = union_all(key_dfs).toDF("ref_table", "ref_column", "value")

    is_same_column = (col("table_name") == col("ref_table")) & (
        col("column_name") == col("ref_column")
    )
    matches = (
        values.join(key_values, "value")
        .filter(~is_same_column)
        .groupBy(*candidate_columns, "ref_table")
        .agg(F.count("*").alias("matched_values"))
    )
    distinct_counts = values.groupBy(candidate_columns).agg(
        F.count("*").alias("distinct_values")
    )
    key_counts = key_values.groupBy("ref_table").agg(F.count("*").alias("key_values"))
    return (
        matches.join(distinct_counts, candidate_columns)
        .filter(col("matched_values") * 100 >= col("distinct_values") * min_percent)
        .join(key_counts, "ref_table")
        .select(
            *candidate_columns,
            "ref_table",
            "distinct_values",
            "matched_values",
            (col("matched_values") / col("key_values")).alias("coverage"),
        )
    )


def _unpivot_columns(table: Table, columns: Sequence[str]) -> DataFrame:
    map_args = [expr for name in columns for expr in (lit(name), table.cell(name))]
    cells = explode(create_map(map_args).cast("map<string, bigint>")).alias(
        "column_name", "value"
    )
    return table.named_rows.select(lit(table.name).alias("table_name"), cells).dropna()
