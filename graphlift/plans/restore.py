"""Restore a database from SQL Server dumps to typed Parquet tables, without a database server.

The output uses the lift's input layout: ``tables`` contains the catalog and one ``<name>.parquet``
per defined table. Reports are written alongside it as UTF-8 JSON Lines files.
"""

from collections.abc import Sequence
from functools import partial
from itertools import batched, groupby
from operator import attrgetter

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, get, lit, replace, struct

from graphlift.concurrency import run_concurrently
from graphlift.functions.dump_values import STRICT_NUMBERS, ValueRules
from graphlift.functions.literals import lexical_form
from graphlift.model import Database
from graphlift.operators import dump_restore
from graphlift.operators.catalog import open_database, quoted_column
from graphlift.operators.dump_restore import LOADED, ORIGIN_COLUMNS
from graphlift.operators.dump_schema import as_catalog
from graphlift.operators.frames import create_local_df, union_all
from graphlift.plans.dumps import read_scripts, write_reports
from graphlift.sources.dumps import Dumps
from graphlift.sources.tables import (
    CATALOG_TABLE,
    ORIGIN_COLUMN,
    read_parquet,
    encode_column_names,
    encode_table_name,
)
from graphlift.storage.outputs import publish, write_table
from graphlift.storage.scratch import materialize, create_scratch_folder

_MAX_CONCURRENT_TABLES = 8


def restore_dumps(
    dumps: Dumps, db_name: str, output: str, rules: ValueRules = STRICT_NUMBERS
) -> DataFrame:
    """Write the tables defined in the dumps, loading the rows that conform to their schemas.

    Returns the ``status`` of each parseable INSERT; see :mod:`graphlift.operators.dump_restore`.
    Loaded rows also include their ``cells``, read back from the table, and a count of ``dangling``
    foreign keys. These do not reject a row, since foreign keys are often added without validation.

    Rejected rows go to ``quarantine`` with their raw values and status. ``dangling`` lists the
    missing references, ``damaged`` the skipped files and ``unreadable`` the skipped statements.
    """
    spark = dumps.files.sparkSession
    scripts = read_scripts(dumps)
    tables = scripts.definitions.tables
    is_loaded = col("status") == LOADED
    validated = materialize(dump_restore.validate_rows(scripts.inserts, tables, rules))
    staged = _stage_by_table(dump_restore.mark_duplicates(validated))
    loaded = staged.filter(is_loaded)
    rejected = staged.filter(~is_loaded).drop("cells", "table")
    storage_types = materialize(dump_restore.infer_storage_types(loaded, tables, rules))
    columns = [
        list(group)
        for _, group in groupby(
            sorted(storage_types.collect()), attrgetter("table_name")
        )
    ]
    if any(cols[0].table_name == CATALOG_TABLE for cols in columns):
        raise ValueError(f"a table is called {CATALOG_TABLE!r}, like the catalog")

    with publish(spark, output) as run_dir:
        tables_dir = f"{run_dir}/tables"
        catalog = _build_stored_catalog(tables, storage_types, db_name)
        raw_inserts = scripts.inserts.select(*ORIGIN_COLUMNS, "columns", "constants")
        stored, dangling, *_ = run_concurrently(
            spark,
            lambda: _write_tables(loaded, columns, tables_dir),
            lambda: materialize(dump_restore.find_dangling_references(loaded, tables)),
            lambda: catalog.write.parquet(
                f"{tables_dir}/{encode_table_name(CATALOG_TABLE)}"
            ),
            lambda: rejected.join(raw_inserts, list(ORIGIN_COLUMNS)).write.json(
                f"{run_dir}/quarantine"
            ),
            lambda: write_reports(dumps, scripts.unread, run_dir),
        )
        dangling.write.json(f"{run_dir}/dangling")
    dangling_counts = dangling.groupBy(*ORIGIN_COLUMNS).agg(
        count("*").cast("int").alias("dangling")
    )
    with_counts = stored.join(dangling_counts, list(ORIGIN_COLUMNS), "left").fillna(
        {"dangling": 0}
    )
    return union_all([rejected, with_counts.withColumn("status", lit(LOADED))])


def open_restored(spark: SparkSession, output: str) -> tuple[Database, DataFrame]:
    """Open a restored database and its catalog in the form the export jobs expect."""

    def read_table(name: str) -> DataFrame:
        return read_parquet(
            spark, f"{output}/tables/{encode_table_name(name)}", spread=True
        )

    catalog = read_table(CATALOG_TABLE)
    (db_name,) = catalog.agg(F.max("db_name")).first()
    return open_database(catalog, db_name, read_table), catalog


def _stage_by_table(df: DataFrame) -> DataFrame:
    """Stage the rows partitioned by table, so that each table's write can prune the others."""
    path = f"{create_scratch_folder(df.sparkSession)}/rows"
    with_partition_key = df.withColumn("table", F.hash("table_name"))
    with_partition_key.write.partitionBy("table").parquet(path)
    return df.sparkSession.read.schema(with_partition_key.schema).parquet(path)


def _build_stored_catalog(
    tables: DataFrame, storage_types: DataFrame, db_name: str
) -> DataFrame:
    """Build the catalog with each column's storage type, from which its XSD datatype is derived."""
    declared = as_catalog(tables, db_name)
    stored_type = replace("stored_type", lit("string"), lit("text"))
    stored = declared.join(storage_types, ["table_name", "column_name"])
    return stored.withColumn("data_type", stored_type).select(declared.columns)


def _write_tables(
    loaded: DataFrame, columns: Sequence[Sequence[Row]], folder: str
) -> DataFrame:
    spark = loaded.sparkSession
    stored = [
        create_local_df(
            spark,
            [],
            loaded.select(*ORIGIN_COLUMNS, "table_name", "cells").schema.toDDL(),
        )
    ]
    for batch in batched(columns, _MAX_CONCURRENT_TABLES):
        stored += run_concurrently(
            spark,
            *(partial(_write_typed_table, loaded, cols, folder) for cols in batch),
        )
    return union_all(stored)


def _write_typed_table(
    loaded: DataFrame, columns: Sequence[Row], folder: str
) -> DataFrame:
    """Write one table and return its stored rows, with each value's lexical form in ``cells``."""
    table_name = lit(columns[0].table_name)
    table_df = loaded.filter(
        (col("table") == F.hash(table_name)) & (col("table_name") == table_name)
    )
    values = (get("cells", index).cast(data_type) for _, index, _, data_type in columns)
    column_names = encode_column_names([column.column_name for column in columns])
    typed_cols = (value.alias(name) for value, name in zip(values, column_names))
    path = f"{folder}/{encode_table_name(columns[0].table_name)}"
    stored = write_table(
        table_df.select(*typed_cols, struct(*ORIGIN_COLUMNS).alias(ORIGIN_COLUMN)), path
    )
    literals = (
        lexical_form(col(quoted_column(field.name)), field.dataType)
        for field in stored.schema[:-1]
    )
    cells = array(*literals).alias("cells")
    return stored.select(f"{ORIGIN_COLUMN}.*", table_name.alias("table_name"), cells)
