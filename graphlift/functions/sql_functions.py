"""Spark SQL UDFs for IRIs, labels, literals and RDF terms.

Each UDF is a SQL expression that Spark inlines into the query, so it needs no Python worker
and is optimised and compiled like the equivalent column function.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from graphlift.vocabulary import LEGACY_NAMES, STRAY_ESCAPE, common_namespaces

# Function signatures and bodies, in dependency order. A placeholder in braces refers to an
# earlier function or to a value supplied by :func:`register_functions`.
DEFINITIONS = {
    # Ontology IRIs and labels for tables, columns and foreign keys.
    "percent_encode(text STRING) RETURNS STRING": """
        replace(replace(replace(url_encode(text), '+', '%20'), '*', '%2A'), '%7E', '~')""",
    "class_iri(table_name STRING) RETURNS STRING": """
        'db:' || {percent_encode}(table_name)""",
    "column_property(table_name STRING, column_name STRING) RETURNS STRING": """
        {class_iri}(table_name || '$' || column_name)""",
    "link_property(ref_table STRING, ref_columns ARRAY<STRING>) RETURNS STRING": """
        {column_property}('fk-' || ref_table, array_join(ref_columns, '$'))""",
    "class_label(table_name STRING) RETURNS STRING": """
        translate(table_name, '$', ' ')""",
    "column_label(table_name STRING, column_name STRING) RETURNS STRING": """
        {class_label}(table_name || '$' || column_name)""",
    "link_label(ref_table STRING, ref_columns ARRAY<STRING>) RETURNS STRING": """
        {column_label}('fk-' || ref_table, array_join(ref_columns, '$'))""",
    # Lexical forms of literals, by data type.
    "integer_text(val BIGINT) RETURNS STRING": "string(val)",
    "decimal_text(val DECIMAL(38, 18), places INT DEFAULT 2) RETURNS STRING": """
        replace(format_number(val, places), ',')""",
    "double_text(val DOUBLE) RETURNS STRING": "replace(string(val + 0D), 'Infinity', 'INF')",
    "boolean_text(val BOOLEAN) RETURNS STRING": "string(val)",
    "datetime_text(val TIMESTAMP_NTZ) RETURNS STRING": """
        rpad(
            replace(string(val), ' ', 'T'),
            greatest(length(string(val)), instr(string(val), '.') + 6),
            '0'
        )""",
    "binary_text(val BINARY) RETURNS STRING": "hex(val)",
    "list_text(val ARRAY<STRING>) RETURNS STRING": "to_json(val)",
    # IRIs.
    "expand_prefix(iri STRING) RETURNS STRING": """
        coalesce(
            try_element_at({bases}, left(iri, instr(iri, ':'))) || substr(iri, instr(iri, ':') + 1),
            iri
        )""",
    "is_http_iri(iri STRING) RETURNS BOOLEAN": """
        startswith(iri, 'http://') OR startswith(iri, 'https://')""",
    # N-Triples term serialisation. An object without a datatype is an IRI.
    "escape_literal(text STRING) RETURNS STRING": r"""
        replace(replace(replace(replace(replace(
            text, r'\', r'\\'), '"', r'\"'), chr(10), r'\n'), chr(13), r'\r'), chr(9), r'\t')""",
    "iri_term(iri STRING) RETURNS STRING": """
        '<' || {expand_prefix}(if(iri = '', 'owl:Nothing', iri)) || '>'""",
    "literal_term(text STRING, datatype STRING, lang STRING) RETURNS STRING": """
        '"' || {escape_literal}(text) || '"'
        || coalesce('@' || lang, '^^' || {iri_term}(datatype), '')""",
    "object_term(o STRING, datatype STRING, lang STRING) RETURNS STRING": """
        if(datatype IS NULL, {iri_term}(o), {literal_term}(o, datatype, lang))""",
    # Cleanup for legacy exports.
    "repair_namespace(iri STRING) RETURNS STRING": "coalesce({repaired}iri)",
    "strip_stray_escapes(text STRING) RETURNS STRING": "replace(text, {stray_escape})",
}


def register_functions(
    spark: SparkSession,
    namespaces: Mapping[str, str] | None = None,
    repairs: Mapping[str, str] = LEGACY_NAMES,
    prefix: str = "",
) -> None:
    """Register :data:`DEFINITIONS` as temporary functions, prepending ``prefix`` to each name.

    ``namespaces`` lists the prefixes to expand and defaults to the common namespaces. ``repairs``
    maps old IRI prefixes to new ones; ``repair_namespace`` applies the first match.
    """
    prefix_map = common_namespaces() if namespaces is None else namespaces
    bases = ", ".join(
        f"{_to_sql_literal(f'{name}:')}, {_to_sql_literal(base)}"
        for name, base in prefix_map.items()
    )
    substitutions = {
        "bases": f"CAST(map({bases}) AS MAP<STRING, STRING>)",
        "repaired": "".join(
            f"{_replace_prefix_sql(*pair)}, " for pair in repairs.items()
        ),
        "stray_escape": _to_sql_literal(STRAY_ESCAPE),
    }
    for signature, body in DEFINITIONS.items():
        definition = f"{prefix}{signature} RETURN {body.format_map(substitutions)}"
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")
        name = signature.partition("(")[0]
        substitutions[name] = prefix + name


def _replace_prefix_sql(old: str, new: str) -> str:
    suffix_sql = f"substr(iri, {len(old) + 1})"
    return f"if(startswith(iri, {_to_sql_literal(old)}), {_to_sql_literal(new)} || {suffix_sql}, NULL)"


def _to_sql_literal(text: str) -> str:
    """Hex-encode a string for SQL so escape settings and variable substitution cannot alter it."""
    return f"string(X'{text.encode().hex()}')"
