"""DuckDB reference queries for the expected results of :mod:`graphlift.queries.catalog`."""

_BASE = """
base AS (
    SELECT *, coalesce(list_contains([u.constraint_type FOR u IN key_uses], 'PRIMARY KEY'), false)
              AS is_primary
    FROM db_catalog
    WHERE table_type = 'BASE TABLE' AND table_schema = if(db_type = 'mysql', db_name, 'public')
),
entries AS (
    SELECT DISTINCT db_name, table_name, column_name, u.*
    FROM (SELECT *, unnest(key_uses) AS u FROM base)
    WHERE u.constraint_type = 'FOREIGN KEY' AND u.constraint_name IS NOT NULL
      AND u.key_position IS NOT NULL AND u.ref_table IS NOT NULL AND u.ref_column IS NOT NULL
)"""

CATALOG_BASE_TABLES = f"""
WITH {_BASE},
marked AS (SELECT *, bool_or(is_primary) OVER (PARTITION BY db_name, table_name) AS keyed FROM base)
SELECT db_name, table_name, count(*) AS column_count, keyed AS has_primary_key,
       list(column_name ORDER BY ordinal_position, column_name)
           FILTER (is_primary OR NOT keyed) AS identity_columns,
       coalesce(list(column_name ORDER BY ordinal_position, column_name)
           FILTER (keyed AND NOT is_primary), []) AS other_columns
FROM marked GROUP BY db_name, table_name, keyed
"""

CATALOG_COLUMN_TYPES = f"""
WITH {_BASE}
SELECT db_name, table_name, column_name, data_type, is_nullable = 'YES' AS nullable, is_primary,
       CASE WHEN regexp_matches(data_type, 'interval|point') THEN 'xsd:string'
            WHEN contains(data_type, 'int') THEN 'xsd:integer'
            WHEN regexp_matches(
                data_type, 'char|name|text|pg_node_tree|regproc|xid|bytea|USER-DEFINED'
            ) THEN 'xsd:string'
            WHEN regexp_matches(data_type, 'date|time') THEN 'xsd:dateTime'
            WHEN regexp_matches(data_type, 'numeric|real|decimal') THEN 'xsd:decimal'
            WHEN contains(data_type, 'oid') THEN 'xsd:integer'
            WHEN contains(data_type, 'boolean') THEN 'xsd:boolean'
            WHEN regexp_matches(data_type, 'double|float') THEN 'xsd:double'
            ELSE 'xsd:string' END AS datatype
FROM base
"""

CATALOG_FOREIGN_KEYS = f"""
WITH {_BASE},
assembled AS (
    SELECT db_name, table_name, constraint_name, ref_table,
           list(column_name ORDER BY key_position, ref_column, column_name) AS own_columns,
           list(ref_column ORDER BY key_position, ref_column, column_name) AS ref_columns
    FROM entries GROUP BY ALL
)
SELECT *, list_sort(list_distinct(ref_columns)) IS NOT DISTINCT FROM (
           SELECT list(column_name ORDER BY column_name) FROM base
           WHERE is_primary AND base.db_name = k.db_name AND base.table_name = k.ref_table
       ) AS to_primary_key
FROM assembled k
"""

TABLE_LOAD_ORDER = f"""
WITH RECURSIVE {_BASE},
base_tables AS (SELECT DISTINCT db_name, table_name FROM base),
parents AS (
    SELECT DISTINCT db_name, table_name, ref_table FROM entries
    WHERE ref_table <> table_name AND (db_name, ref_table) IN (FROM base_tables)
),
ancestors AS (
    FROM parents
    UNION
    SELECT a.db_name, a.table_name, p.ref_table
    FROM ancestors a JOIN parents p ON (p.db_name, p.table_name) = (a.db_name, a.ref_table)
),
stuck AS (
    SELECT DISTINCT db_name, table_name FROM ancestors
    WHERE (db_name, ref_table, ref_table) IN (FROM ancestors)
),
walks AS (
    SELECT db_name, table_name, table_name AS at_table, 0 AS steps
    FROM base_tables ANTI JOIN stuck USING (db_name, table_name)
    UNION
    SELECT w.db_name, w.table_name, p.ref_table, steps + 1
    FROM walks w JOIN parents p ON (p.db_name, p.table_name) = (w.db_name, w.at_table)
),
levels AS (SELECT db_name, table_name, max(steps) AS load_level FROM walks GROUP BY ALL)
SELECT db_name, table_name, count(ref_table) AS parent_count, load_level IS NULL AS blocked,
       load_level
FROM base_tables
LEFT JOIN levels USING (db_name, table_name) LEFT JOIN parents USING (db_name, table_name)
GROUP BY ALL
"""

DERIVE_ONTOLOGY = f"""
WITH {_BASE},
terms(db_name, id, kind, origin, owner, target) AS (
    SELECT db_name, table_name, 'owl:Class', 'table', NULL, NULL FROM base
    UNION
    SELECT db_name, table_name || '$' || column_name, 'owl:DatatypeProperty', 'column',
           table_name, datatype
    FROM ({CATALOG_COLUMN_TYPES}) ANTI JOIN entries USING (db_name, table_name, column_name)
    UNION
    SELECT db_name, 'fk-' || ref_table || '$' || array_to_string(ref_columns, '$'),
           'owl:ObjectProperty', 'column', table_name, 'db:' || url_encode(ref_table)
    FROM ({CATALOG_FOREIGN_KEYS})
)
SELECT DISTINCT db_name, 'db:' || url_encode(id) AS s, p, o,
       if(is_text, 'xsd:string', NULL) AS datatype, if(is_text, 'en', NULL) AS lang
FROM terms, LATERAL (VALUES
    ('rdf:type', kind, false),
    ('rdfs:label', replace(id, '$', ' '), true),
    ('rdfs:comment', replace(id, '$', ' ') || ' auto-generated from SQL ' || origin, true),
    ('rdfs:subClassOf', if(origin = 'table', 'd:Entity', NULL), false),
    ('rdfs:domain', 'db:' || url_encode(owner), false),
    ('rdfs:range', target, false)
) facts(p, o, is_text)
WHERE o IS NOT NULL
"""

PROVENANCE_OF_CATALOG = f"""
WITH {_BASE},
nodes AS (
    SELECT *, 'd:' || url_encode(db_name) AS d, d || '/' || url_encode(table_name) AS t,
           t || '/' || url_encode(column_name) AS c
    FROM base
)
SELECT DISTINCT db_name, s, p, o, datatype
FROM nodes, LATERAL (VALUES
    (d, 'rdf:type', 'd:Database', NULL), (d, 'prov:wasAttributedTo', 'd:lifter', NULL),
    (d, 'd:dbType', db_type, 'xsd:string'), (d, 'd:dbHost', db_host, 'xsd:string'),
    (d, 'd:dbName', db_name, 'xsd:string'), (d, 'rdfs:label', db_name, 'xsd:string'),
    (t, 'rdf:type', 'd:Table', NULL), (t, 'd:inDB', d, NULL),
    (t, 'rdfs:label', table_name, 'xsd:string'),
    (c, 'rdf:type', 'd:Column', NULL), (c, 'd:table', t, NULL),
    (c, 'rdfs:label', column_name, 'xsd:string'), (c, 'd:type', data_type, 'xsd:string'),
    (c, 'd:isPrimaryKey', if(is_primary, 'true', NULL), 'xsd:boolean')
) facts(s, p, o, datatype)
WHERE o IS NOT NULL
"""
