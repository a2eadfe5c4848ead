"""DuckDB reference queries for the jobs in :mod:`graphlift.queries.exports`."""

from graphlift.queries.catalog_sql import DERIVE_ONTOLOGY, PROVENANCE_OF_CATALOG
from graphlift.queries.lifting_sql import SHOP_GRAPH

_NAMESPACE_MAP = """MAP {
    'i:': 'http://example.org/instance#', 'db:': 'http://example.org/shop#',
    'd:': 'http://example.org/dataset#', 'dp:': 'http://example.org/depot#',
    'm:': 'http://example.org/market#', 'rdf:': 'http://www.w3.org/1999/02/22-rdf-syntax-ns#',
    'rdfs:': 'http://www.w3.org/2000/01/rdf-schema#', 'owl:': 'http://www.w3.org/2002/07/owl#',
    'xsd:': 'http://www.w3.org/2001/XMLSchema#', 'prov:': 'http://www.w3.org/ns/prov#'
}"""


def format_iri(iri: str) -> str:
    """Build a SQL expression that expands an IRI's prefix and wraps the IRI in angle brackets."""
    colon_pos = f"strpos({iri}, ':')"
    expanded = f"({_NAMESPACE_MAP})[left({iri}, {colon_pos})] || substr({iri}, {colon_pos} + 1)"
    return f"'<' || coalesce({expanded}, {iri}) || '>'"


def quote_literal(text: str) -> str:
    """Build a SQL expression that escapes a string and wraps it in double quotes."""
    return rf"""'"' || replace(replace(replace(replace(replace({text},
        '\', '\\'), '"', '\"'), chr(10), '\n'), chr(13), '\r'), chr(9), '\t') || '"'"""


EXPORT_DATABASE_TURTLE = f"""
WITH {SHOP_GRAPH},
records AS (
    SELECT s, p, s || '/' || column_name AS record,
           'd:shop/' || table_name || '/' || column_name AS c
    FROM literals
)
SELECT 'schema' AS graph_name, s, p, o, datatype, lang FROM ({DERIVE_ONTOLOGY})
WHERE db_name = 'shop'
UNION SELECT 'instance', s, p, o, datatype, NULL FROM instance_graph
UNION SELECT 'prov', s, p, o, datatype, NULL FROM ({PROVENANCE_OF_CATALOG}) WHERE db_name = 'shop'
UNION SELECT 'prov', o, 'd:inColumn', 'd:shop/' || table_name || '/' || column_name, NULL, NULL
      FROM edges
UNION SELECT 'prov', s, 'd:literalRecord', record, NULL, NULL FROM records
UNION SELECT 'prov', record, 'rdf:type', 'd:LiteralRecord', NULL, NULL FROM records
UNION SELECT 'prov', record, 'd:valInColumn', c, NULL, NULL FROM records
UNION SELECT 'prov', record, 'd:usingPred', p, NULL, NULL FROM records
"""

EXPORT_DATABASE_FRAGMENT = f"""
WITH RECURSIVE {SHOP_GRAPH},
ranked(iri, place) AS (
    SELECT s, rank() OVER (ORDER BY id) FROM shop_customers
    UNION SELECT s, rank() OVER (ORDER BY category, id) FROM shop_products
    UNION SELECT s, rank() OVER (ORDER BY order_no) FROM shop_orders
    UNION SELECT s, dense_rank() OVER (ORDER BY s) FROM shop_notes
),
members(fragment_size, iri) AS (
    SELECT * FROM (
        SELECT 100, iri FROM ranked WHERE place <= 100
        UNION ALL SELECT 10000, iri FROM ranked WHERE place <= 10000
    )
    UNION
    SELECT fragment_size, o FROM members JOIN edges ON s = iri
)
SELECT fragment_size, s, p, o, datatype, place > fragment_size AS pulled_in
FROM members JOIN ranked USING (iri) JOIN instance_graph ON s = iri
"""

EXPORT_INSTANCE_NTRIPLES = f"""
WITH {SHOP_GRAPH}
SELECT concat_ws(' ', {format_iri("s")}, {format_iri("p")},
    if(datatype IS NULL, {format_iri("o")}, {quote_literal("o")} || '^^' || {format_iri("datatype")}), '.'
) AS line_text
FROM instance_graph
"""

_WAREHOUSE_CELLS = " UNION ALL ".join(
    f"""SELECT '{table}', entity, name, if(value = '-0.0', '0.0', value)
    FROM (SELECT row_number() OVER () AS entity, COLUMNS(*)::TEXT
          FROM (SELECT DISTINCT * FROM {table}))
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE entity)))"""
    for table in (
        "region",
        "nation",
        "customer",
        "supplier",
        "part",
        "orders",
        "lineitem",
    )
)

_WAREHOUSE_GRAPH = f"""
cells(table_name, entity, column_name, value) AS ({_WAREHOUSE_CELLS}),
foreign_keys(column_name, ref_column) AS (VALUES
    ('n_regionkey', 'r_regionkey'), ('c_nationkey', 'n_nationkey'), ('s_nationkey', 'n_nationkey'),
    ('o_custkey', 'c_custkey'), ('l_orderkey', 'o_orderkey'), ('l_partkey', 'p_partkey'),
    ('l_suppkey', 's_suppkey')
),
edges AS (
    SELECT c.*, 'db:fk-' || t.table_name || '%24' || ref_column AS p
    FROM cells c JOIN foreign_keys k USING (column_name)
    JOIN cells t ON t.column_name = ref_column AND t.value = c.value
)"""

EXPORT_WAREHOUSE_GRAPH = f"""
WITH {_WAREHOUSE_GRAPH},
triples(s, p, o) AS (
    SELECT DISTINCT (table_name, entity), 'rdf:type', table_name FROM cells
    UNION ALL
    SELECT (table_name, entity), 'db:' || table_name || '%24' || column_name, value FROM cells
    WHERE value IS NOT NULL
    UNION ALL
    SELECT (table_name, entity), p, value FROM edges
)
SELECT p, count(*) AS triples, count(DISTINCT s) AS subjects, count(DISTINCT o) AS objects
FROM triples GROUP BY p
"""

WAREHOUSE_CELL_PROVENANCE = f"""
WITH {_WAREHOUSE_GRAPH}
SELECT table_name, column_name, count(value) AS literal_records,
       (SELECT count(DISTINCT value) FROM edges WHERE edges.column_name = cells.column_name)
           AS referenced_entities
FROM cells GROUP BY table_name, column_name
"""

ROUND_TRIP_LONG_TEXTS = """
WITH triples(s, p, o, datatype) AS (
    SELECT 'i:documents/doc_id=' || doc_id, unnest([
        ('rdf:type', 'db:documents', NULL),
        ('db:documents%24doc_id', doc_id::TEXT, 'xsd:integer'),
        ('db:documents%24text', text, 'xsd:string'),
        ('db:documents%24lang', lang, 'xsd:string'),
        ('db:documents%24source', source, 'xsd:string'),
        ('db:documents%24n_chars', n_chars::TEXT, 'xsd:integer')
    ], recursive := true) FROM documents
    UNION ALL
    SELECT 'i:pages/page_id=' || page_id, unnest([
        ('rdf:type', 'db:pages', NULL),
        ('db:pages%24page_id', page_id::TEXT, 'xsd:integer'),
        ('db:pages%24url', url, 'xsd:string'),
        ('db:pages%24html', html, 'xsd:string')
    ], recursive := true) FROM pages
)
FROM triples WHERE o IS NOT NULL
"""
