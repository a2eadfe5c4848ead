"""Validate rows from SQL Server scripts against the constraints enforced when loading them.

Table definitions are joined to the rows as data, so one query plan handles any number of tables.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_position,
    bool_or,
    coalesce,
    col,
    count,
    forall,
    format_string,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    posexplode,
    regexp_extract,
    size,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from graphlift.functions.dump_values import ValueRules
from graphlift.operators.frames import with_optimizer_barrier, join_skewed
from graphlift.operators.sql_dumps import value_of
from graphlift.storage.scratch import materialize
from graphlift.vocabulary import (
    XSD_BOOLEAN,
    XSD_DATETIME,
    XSD_DECIMAL,
    XSD_DOUBLE,
    XSD_INTEGER,
)

ORIGIN_COLUMNS = ("file_path", "line_no")
LOADED = "loaded"

_FIXED_TYPES = {
    XSD_BOOLEAN: "boolean",
    XSD_DATETIME: "timestamp_ntz",
    XSD_DOUBLE: "double",
}
_MAX_DECIMAL_PRECISION = 38


def validate_rows(
    inserts: DataFrame, tables: DataFrame, rules: ValueRules
) -> DataFrame:
    """Run row-level checks on each parsed INSERT and assign the first matching ``status``.

    The status is ``undefined`` for an unknown table or column, ``unfit`` for a value that does not
    fit its type, ``missing`` for a null in a non-nullable column, and ``loaded`` otherwise.
    ``cells`` holds the row's literal values as text in schema order, and ``key`` holds its primary
    key values.
    """

    def get_raw_value(field: Column) -> Column:
        position = array_position("columns", field["name"]).cast("int")
        return value_of(get("constants", position - 1))

    def to_literal_text(value: Column, field: Column) -> Column:
        return rules.text(value, field["datatype"])

    def has_invalid_null(cells: Column, null_allowed: Column | str) -> Column:
        return array_contains(
            zip_with(
                cells, null_allowed, lambda cell, allowed: cell.isNull() & ~allowed
            ),
            True,
        )

    typed_fields = transform(
        "fields",
        lambda field: field.withField("datatype", rules.datatype(field["type"])),
    )
    with_schema = (
        inserts.filter(col("reason").isNull())
        .join(tables.withColumn("fields", typed_fields), "table_name", "left")
        .withColumn("given", transform("fields", get_raw_value))
        .withColumn("cells", zip_with("given", "fields", to_literal_text))
    )
    cells = col("cells")
    status = (
        when(~size(array_except("columns", "fields.name")).eqNullSafe(0), "undefined")
        .when(has_invalid_null(cells, null_allowed=transform("given", isnull)), "unfit")
        .when(has_invalid_null(cells, null_allowed="fields.nullable"), "missing")
        .otherwise(LOADED)
    )
    return with_optimizer_barrier(with_schema, ["given", "cells"]).select(
        *ORIGIN_COLUMNS,
        "table_name",
        status.alias("status"),
        cells,
        _get_cells(col("primary_key")).alias("key"),
    )


def mark_duplicates(validated: DataFrame) -> DataFrame:
    """Mark loaded rows sharing a primary key as ``duplicate``, except the first by path and line.

    Duplicates are detected by shuffling only keys. Rows are then joined to just the duplicate keys.
    """
    origin = struct(*ORIGIN_COLUMNS)
    is_loaded = col("status") == LOADED
    duplicate_keys = (
        validated.filter(is_loaded & (size("key") > 0))
        .groupBy("table_name", "key")
        .agg(when(count("*") > 1, F.min(origin)).alias("first"))
        .dropna()
    )
    status = when(is_loaded & (origin > col("first")), "duplicate").otherwise(
        col("status")
    )
    joined = validated.join(materialize(duplicate_keys), ["table_name", "key"], "left")
    return joined.select(*ORIGIN_COLUMNS, "table_name", status.alias("status"), "cells")


def find_dangling_references(loaded: DataFrame, tables: DataFrame) -> DataFrame:
    """Find foreign keys of loaded rows with no loaded parent row. Keys with nulls are ignored."""
    join_keys = ["ref_table", "ref_columns", "key"]
    foreign_keys = tables.select("table_name", "fields", inline("foreign_keys"))
    child_rows = loaded.join(foreign_keys, "table_name").withColumn(
        "key", _get_cells(col("columns"))
    )
    referenced = foreign_keys.select(
        col("ref_table").alias("table_name"), *join_keys[:2]
    ).distinct()
    parent_rows = join_skewed(
        loaded, referenced.join(tables, "table_name"), "table_name"
    )
    parent_keys = (
        parent_rows.withColumn("key", _get_cells(col("ref_columns")))
        .select(join_keys)
        .distinct()
    )
    with_non_null_keys = child_rows.filter(forall("key", isnotnull))
    child_keys = with_non_null_keys.select(
        *ORIGIN_COLUMNS, "table_name", "columns", *join_keys
    )
    return join_skewed(child_keys, parent_keys, join_keys, "left_anti").select(
        child_keys.columns
    )


def infer_storage_types(
    loaded: DataFrame, tables: DataFrame, rules: ValueRules
) -> DataFrame:
    """Infer a lossless Spark ``stored_type`` for each ``table_name`` and ``column_name``.

    A column widens to decimal for integers over 64 bits, and to string for numbers over 38 digits.
    """
    datatype, cell = col("datatype"), col("cell")
    columns = tables.select(
        "table_name", posexplode("fields").alias("index", "field")
    ).select(
        "table_name",
        "index",
        "field.name",
        rules.datatype(col("field.type")).alias("datatype"),
    )
    numeric_stats = (
        loaded.select("table_name", posexplode("cells").alias("index", "cell"))
        .filter(cell.rlike(r"\A-?[0-9.]++\z"))
        .groupBy("table_name", "index")
        .agg(
            F.max(length(regexp_extract(cell, "[0-9]++", 0))).alias("digits"),
            F.max(length(regexp_extract(cell, r"\.([0-9]*+)", 1))).alias("places"),
            bool_or(cell.try_cast("bigint").isNull()).alias("overflows"),
        )
    )
    scale = when(datatype == XSD_DECIMAL, greatest("places", lit(2))).otherwise(0)
    is_exact_numeric = datatype.isin(XSD_INTEGER, XSD_DECIMAL)
    stored_type = coalesce(
        when((datatype == XSD_INTEGER) & ~col("overflows").eqNullSafe(True), "bigint"),
        when(
            is_exact_numeric & (zeroifnull("digits") + scale <= _MAX_DECIMAL_PRECISION),
            format_string(f"decimal({_MAX_DECIMAL_PRECISION},%d)", scale),
        ),
        *(
            when(datatype == xsd_type, spark_type)
            for xsd_type, spark_type in _FIXED_TYPES.items()
        ),
        lit("string"),
    )
    return columns.join(numeric_stats, ["table_name", "index"], "left").select(
        "table_name",
        "index",
        col("name").alias("column_name"),
        stored_type.alias("stored_type"),
    )


def _get_cells(column_names: Column) -> Column:
    """Look up a row's cells by column name, with null for names not in the table's ``fields``."""
    return transform(
        column_names,
        lambda name: get("cells", array_position("fields.name", name).cast("int") - 1),
    )
