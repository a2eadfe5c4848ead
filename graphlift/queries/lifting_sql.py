"""DuckDB reference queries for the jobs in :mod:`graphlift.queries.lifting`."""

from graphlift.queries.catalog_sql import CATALOG_COLUMN_TYPES, DERIVE_ONTOLOGY


def format_iso_datetime(column: str) -> str:
    """Build a SQL expression that formats a date or timestamp as an ISO 8601 literal value."""
    return (
        f"replace(strftime({column}::TIMESTAMP, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '')"
    )


SHOP_GRAPH = f"""
shop_customers AS (SELECT 'i:src_customer/id=' || id AS s, * FROM src_customer),
shop_products AS (
    SELECT 'i:src_product/category=' || category || ';id=' || id AS s, * FROM src_product
),
shop_orders AS (SELECT 'i:src_order/order_no=' || order_no AS s, * FROM src_order),
shop_notes AS (
    SELECT 'i:src_note/row-' || sha256(concat_ws(';',
               'order_no=' || order_no, 'note_no=' || note_no, 'author=' || url_encode(author),
               'body=' || url_encode(body), 'noted_at=' || url_encode({format_iso_datetime("noted_at")})
           )) AS s, *
    FROM src_note
),
named_rows(table_name, s) AS (
    SELECT 'src_customer', s FROM shop_customers
    UNION ALL SELECT 'src_product', s FROM shop_products
    UNION ALL SELECT 'src_order', s FROM shop_orders
    UNION ALL SELECT 'src_note', s FROM shop_notes
),
cells(table_name, s, column_name, o, datatype, is_empty) AS (
    SELECT 'src_customer', s, unnest([
        ('id', id::TEXT, 'xsd:integer', id = 0),
        ('full_name', full_name, 'xsd:string', full_name = ''),
        ('email', email, 'xsd:string', email = ''),
        ('referrer_id', referrer_id::TEXT, 'xsd:integer', referrer_id = 0),
        ('born', {format_iso_datetime("born")}, 'xsd:dateTime', false),
        ('active', active::TEXT, 'xsd:boolean', NOT active),
        ('credit', credit::TEXT, 'xsd:decimal', credit = 0),
        ('tag_list', to_json(tag_list)::TEXT, 'xsd:string', len(tag_list) = 0),
        ('remark', remark, 'xsd:string', remark = ''),
        ('created_at', {format_iso_datetime("created_at")}, 'xsd:dateTime', false)
    ], recursive := true) FROM shop_customers
    UNION
    SELECT 'src_product', s, unnest([
        ('category', category::TEXT, 'xsd:integer', category = 0),
        ('id', id::TEXT, 'xsd:integer', id = 0),
        ('title', title, 'xsd:string', title = ''),
        ('price', price::TEXT, 'xsd:decimal', price = 0),
        ('barcode', hex(barcode), 'xsd:string', hex(barcode) = '')
    ], recursive := true) FROM shop_products
    UNION
    SELECT 'src_order', s, unnest([
        ('order_no', order_no::TEXT, 'xsd:integer', order_no = 0),
        ('product_category', product_category::TEXT, 'xsd:integer', product_category = 0),
        ('product_id', product_id::TEXT, 'xsd:integer', product_id = 0),
        ('customer_id', customer_id::TEXT, 'xsd:integer', customer_id = 0),
        ('payer_id', payer_id::TEXT, 'xsd:integer', payer_id = 0),
        ('quantity', quantity::TEXT, 'xsd:integer', quantity = 0),
        ('status', status, 'xsd:string', status = ''),
        ('placed_at', {format_iso_datetime("placed_at")}, 'xsd:dateTime', false)
    ], recursive := true) FROM shop_orders
    UNION
    SELECT 'src_note', s, unnest([
        ('order_no', order_no::TEXT, 'xsd:integer', order_no = 0),
        ('note_no', note_no::TEXT, 'xsd:integer', note_no = 0),
        ('author', author, 'xsd:string', author = ''),
        ('body', body, 'xsd:string', body = ''),
        ('noted_at', {format_iso_datetime("noted_at")}, 'xsd:dateTime', false)
    ], recursive := true) FROM shop_notes
),
literals AS (
    SELECT *, 'db:' || table_name || '%24' || column_name AS p FROM cells WHERE o IS NOT NULL
),
pointers(table_name, fk_columns, s, p, o) AS (
    SELECT 'src_customer', 'referrer_id', s, 'db:fk-src_customer%24id',
           'i:src_customer/id=' || referrer_id FROM shop_customers
    UNION ALL
    SELECT 'src_order', 'customer_id', s, 'db:fk-src_customer%24id',
           'i:src_customer/id=' || customer_id FROM shop_orders
    UNION ALL
    SELECT 'src_order', 'payer_id', s, 'db:fk-src_customer%24id',
           'i:src_customer/id=' || payer_id FROM shop_orders
    UNION ALL
    SELECT 'src_order', 'product_category,product_id', s, 'db:fk-src_product%24category%24id',
           'i:src_product/category=' || product_category || ';id=' || product_id FROM shop_orders
    UNION ALL
    SELECT 'src_note', 'order_no', s, 'db:fk-src_order%24order_no',
           'i:src_order/order_no=' || order_no FROM shop_notes
),
edges AS (
    SELECT DISTINCT table_name, s, p, o, unnest(string_split(fk_columns, ',')) AS column_name
    FROM pointers WHERE o IN (SELECT s FROM named_rows)
),
instance_graph(table_name, s, p, o, datatype) AS (
    SELECT table_name, s, 'rdf:type', 'db:' || table_name, NULL FROM named_rows
    UNION SELECT table_name, s, p, o, datatype FROM literals
    UNION SELECT table_name, s, p, o, NULL FROM edges
)"""

MINT_ROW_IRIS = f"""
WITH {SHOP_GRAPH}
SELECT s AS iri, table_name, 'db:' || table_name AS class_iri, count(*) AS source_rows
FROM named_rows GROUP BY ALL
"""

LIFT_DATABASE = f"WITH {SHOP_GRAPH} SELECT s, p, o, datatype FROM instance_graph"

LIFT_NONEMPTY_LITERALS = f"""
WITH {SHOP_GRAPH} SELECT s, p, o, datatype FROM literals WHERE NOT is_empty
"""

LIFT_FK_EDGES = f"""
WITH {SHOP_GRAPH}
SELECT s, p, o, list(column_name ORDER BY column_name) AS via_columns FROM edges GROUP BY ALL
"""

MISSING_CELL_REPORT = f"""
WITH {SHOP_GRAPH}
SELECT table_name, column_name, count(*) AS entities, count(*) - count(o) AS null_cells,
       count(o) FILTER (is_empty) AS empty_cells, count(o) FILTER (NOT is_empty) AS kept_cells
FROM cells GROUP BY ALL
"""

ESTIMATE_EXPORT_SIZE = f"""
WITH {SHOP_GRAPH}
FROM (SELECT table_name, count(*) AS source_rows FROM named_rows GROUP BY ALL)
NATURAL JOIN (SELECT table_name, count(*) AS instance_triples FROM instance_graph GROUP BY ALL)
NATURAL JOIN (SELECT table_name, 4 * count(*) AS cell_prov_triples FROM literals GROUP BY ALL)
"""

DISCOVER_FOREIGN_KEYS = """
WITH cells(table_name, column_name, value) AS (
    SELECT 'region', 'r_regionkey', r_regionkey FROM region
    UNION SELECT 'nation', name, value FROM (UNPIVOT nation ON n_nationkey, n_regionkey)
    UNION SELECT 'customer', name, value FROM (UNPIVOT customer ON c_custkey, c_nationkey)
    UNION SELECT 'supplier', name, value FROM (UNPIVOT supplier ON s_suppkey, s_nationkey)
    UNION SELECT 'part', name, value FROM (UNPIVOT part ON p_partkey, p_size)
    UNION SELECT 'orders', name, value FROM (UNPIVOT orders ON o_orderkey, o_custkey)
    UNION SELECT 'lineitem', name, value
          FROM (UNPIVOT lineitem ON l_orderkey, l_partkey, l_suppkey, l_linenumber)
),
sized AS (SELECT *, count(*) OVER (PARTITION BY column_name) AS size FROM cells)
SELECT c.table_name, c.column_name, t.table_name AS ref_table, c.size AS distinct_values,
       count(*) AS matched_values, count(*) / t.size AS coverage
FROM sized c JOIN sized t ON c.value = t.value AND c.column_name <> t.column_name
WHERE t.column_name IN
    ('r_regionkey', 'n_nationkey', 'c_custkey', 's_suppkey', 'p_partkey', 'o_orderkey')
GROUP BY c.table_name, c.column_name, t.table_name, c.size, t.size
HAVING count(*) >= 0.95 * c.size
"""

CHECK_LIFTED_DATABASE = f"""
WITH {SHOP_GRAPH},
ontology AS (
    SELECT s, p, o FROM ({DERIVE_ONTOLOGY}) WHERE db_name = 'shop'
    UNION
    SELECT 'db:' || url_encode(table_name || '$' || column_name),
           unnest(['rdfs:domain', 'rdfs:range']), unnest(['db:' || table_name, datatype])
    FROM ({CATALOG_COLUMN_TYPES}) WHERE db_name = 'shop'
)
SELECT p, CASE
    WHEN p = 'rdf:type' THEN NULL
    WHEN p NOT IN (SELECT s FROM ontology) THEN 'undeclared'
    WHEN (p, 'rdfs:domain', 'db:' || table_name) NOT IN (FROM ontology) THEN 'domain'
    WHEN (p, 'rdfs:range', coalesce(datatype, regexp_replace(o, '^i(:.*?)/.*', 'db\\1')))
        NOT IN (FROM ontology) THEN 'range'
END AS violation, count(*) AS triples
FROM instance_graph GROUP BY ALL
"""

ORDERS_PER_REGION_VIA_GRAPH = """
SELECT r_name, count(*) AS order_count, count(DISTINCT c_custkey) AS customer_count
FROM orders JOIN customer ON o_custkey = c_custkey JOIN nation ON c_nationkey = n_nationkey
JOIN region ON n_regionkey = r_regionkey
GROUP BY r_name
"""
