"""DuckDB reference SQL for the jobs in :mod:`graphlift.queries.references`."""

from graphlift.queries.lifting_sql import SHOP_GRAPH

FIND_UNRESOLVED_REFERENCES = f"""
WITH {SHOP_GRAPH}
SELECT table_name, fk_columns, o AS missing_iri, count(*) AS referencing_rows
FROM pointers WHERE o NOT IN (SELECT s FROM named_rows) GROUP BY ALL
"""

LOOKUP_ROWS_BY_KEY = """
FROM src_product WHERE (category, id) IN
    (SELECT product_category, product_id FROM src_order WHERE status = 'disputed')
"""

COMPUTE_REFERENCE_CLOSURE = f"""
WITH RECURSIVE {SHOP_GRAPH},
reached(iri, hops) USING KEY (iri) AS (
    SELECT s, 0 FROM shop_orders WHERE status = 'disputed'
    UNION ALL
    SELECT o, hops + 1 FROM reached JOIN edges ON s = iri
    WHERE o NOT IN (SELECT iri FROM recurring.reached)
)
SELECT DISTINCT iri, table_name, hops FROM reached JOIN named_rows ON s = iri
"""

COMPUTE_CASCADE_DELETE_IMPACT = f"""
WITH RECURSIVE {SHOP_GRAPH},
reached(iri, hops) USING KEY (iri) AS (
    SELECT s, 0 FROM shop_customers WHERE NOT active
    UNION ALL
    SELECT s, hops + 1 FROM reached JOIN edges ON o = iri
    WHERE s NOT IN (SELECT iri FROM recurring.reached)
)
SELECT DISTINCT iri, table_name, hops FROM reached JOIN named_rows ON s = iri
"""

FIND_REFERENCE_CYCLES = """
WITH RECURSIVE walks(id, path, next_id) AS (
    SELECT id, [id], referrer_id FROM src_customer
    UNION ALL
    SELECT w.id, list_append(path, c.id), c.referrer_id
    FROM walks w JOIN src_customer c ON c.id = next_id WHERE NOT list_contains(path, c.id)
),
whole AS (
    SELECT *, list_position(path, next_id) AS ring_start FROM walks
    QUALIFY len(path) = max(len(path)) OVER (PARTITION BY id)
)
SELECT id,
       CASE WHEN next_id IS NULL THEN 'root' WHEN ring_start > 0 THEN 'cycle' ELSE 'dangling' END
           AS ending,
       if(ring_start > 0, list_min(path[ring_start:]), path[-1]) AS end_id,
       (coalesce(ring_start, len(path)) - 1)::INT AS hops
FROM whole
"""
