"""Convert between typed values and RDF literals."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_number,
    greatest,
    instr,
    length,
    lit,
    octet_length,
    replace,
    rpad,
    size,
    substring,
    timestamp_add,
    to_json,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    MapType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from graphlift.vocabulary import (
    XSD_BOOLEAN,
    XSD_DATETIME,
    XSD_DECIMAL,
    XSD_DOUBLE,
    XSD_INTEGER,
    XSD_STRING,
)

# Substring patterns for SQL type names and their XSD datatypes. The first match takes precedence.
SQL_TYPE_GROUPS = (
    ("interval|point", XSD_STRING),
    ("int", XSD_INTEGER),
    ("char|name|text|pg_node_tree|regproc|xid|bytea|USER-DEFINED", XSD_STRING),
    ("date|time", XSD_DATETIME),
    ("numeric|real|decimal", XSD_DECIMAL),
    ("oid", XSD_INTEGER),
    ("boolean", XSD_BOOLEAN),
    ("double|float", XSD_DOUBLE),
)

_FLOATING = (FloatType, DoubleType)
_SPARK_TYPE_GROUPS = (
    (IntegralType, XSD_INTEGER),
    (DecimalType, XSD_DECIMAL),
    (_FLOATING, XSD_DOUBLE),
    (BooleanType, XSD_BOOLEAN),
    ((DateType, TimestampNTZType, TimestampType), XSD_DATETIME),
)

_INTEGER = r"[+-]?[0-9]++"
_DECIMAL = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"

# Up to this scale, a cast to string never uses scientific notation, which xsd:decimal forbids.
_PLAIN_DECIMAL_SCALE = 6


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the whole string matches. Unlike ``$``, a trailing newline is not ignored."""
    return text.rlike(rf"\A(?:{pattern})\z")


def sql_type_to_xsd(type_name: Column) -> Column:
    """Map a catalog's SQL type name to an XSD datatype, defaulting to ``xsd:string``."""
    cases = [
        when(type_name.rlike(pattern), datatype)
        for pattern, datatype in SQL_TYPE_GROUPS
    ]
    return coalesce(*cases, lit(XSD_STRING))


def spark_type_to_xsd(data_type: DataType) -> str:
    """Map a Spark type to the XSD datatype of its :func:`lexical_form` output."""
    matches = (
        name for types, name in _SPARK_TYPE_GROUPS if isinstance(data_type, types)
    )
    return next(matches, XSD_STRING)


def lexical_form(value: Column, data_type: DataType) -> Column:
    """Convert a value losslessly to its RDF lexical form, independent of the session time zone.

    Dates are formatted as midnight, instants in UTC, binary as hex and nested values as JSON.
    """
    if isinstance(data_type, TimestampNTZType):
        return format_timestamp(value)
    if isinstance(data_type, TimestampType):
        epoch = lit("1970-01-01").cast("timestamp_ntz")
        return format_timestamp(timestamp_add("MICROSECOND", unix_micros(value), epoch))
    if isinstance(data_type, DateType):
        return concat(value.cast("string"), lit("T00:00:00"))
    if isinstance(data_type, _FLOATING):
        without_negative_zero = value + lit(0).cast(data_type)
        return replace(
            without_negative_zero.cast("string"), lit("Infinity"), lit("INF")
        )
    if isinstance(data_type, DecimalType) and data_type.scale > _PLAIN_DECIMAL_SCALE:
        return replace(format_number(value, data_type.scale), lit(","))
    if isinstance(data_type, BinaryType):
        return F.hex(value)
    if isinstance(data_type, (ArrayType, MapType, StructType)):
        ts_format = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
        options = {
            "timestampFormat": ts_format,
            "timestampNTZFormat": ts_format,
            "timeZone": "UTC",
        }
        return to_json(value, options)
    return value.cast("string")


def format_timestamp(value: Column) -> Column:
    """Format a ``timestamp_ntz`` as ISO 8601, with six fractional digits unless all are zero."""
    text = replace(value.cast("string"), lit(" "), lit("T"))
    return rpad(text, greatest(length(text), instr(text, ".") + 6), "0")


def is_empty_value(value: Column, data_type: DataType) -> Column:
    """Check whether a non-null value is zero, false, or an empty string, binary, array or map."""
    if isinstance(data_type, NumericType):
        return value == 0
    if isinstance(data_type, BooleanType):
        return ~value
    if isinstance(data_type, (StringType, BinaryType)):
        return octet_length(value) == 0
    if isinstance(data_type, (ArrayType, MapType)):
        return size(value) == 0
    return lit(False)


def parse_integer(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a 64-bit integer, or return null if invalid."""
    return when(is_full_match(text, _INTEGER), text.try_cast("bigint"))


def parse_timestamp(text: Column) -> Column:
    """Parse ``YYYY-MM-DD[ T]HH:MM:SS`` with up to six fractional digits; return null if invalid."""
    is_well_formed = is_full_match(text, rf"{_DATE}[ T]{_TIME}(?:\.[0-9]{{1,6}})?")
    return when(is_well_formed, text.try_cast("timestamp_ntz"))


def is_valid_for_datatype(text: Column, datatype: Column) -> Column:
    """Validate an integer, decimal, boolean or dateTime literal. Other datatypes always pass."""
    matches_datetime = is_full_match(text, rf"{_DATE}T{_TIME}(?:\.[0-9]++)?")
    is_valid_date = substring(text, 1, 10).try_cast("date").isNotNull()
    return (
        when(datatype == XSD_INTEGER, is_full_match(text, _INTEGER))
        .when(datatype == XSD_DECIMAL, is_full_match(text, _DECIMAL))
        .when(datatype == XSD_BOOLEAN, text.isin("true", "false", "1", "0"))
        .when(datatype == XSD_DATETIME, matches_datetime & is_valid_date)
        .otherwise(True)
    )
