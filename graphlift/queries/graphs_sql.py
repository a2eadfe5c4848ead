"""DuckDB reference queries for the jobs in :mod:`graphlift.queries.graphs`."""

from graphlift.queries.exports_sql import quote_literal

DEPOT_GRAPH = """
triples AS (
    SELECT DISTINCT s, p, o, datatype, lang FROM graph_triples WHERE graph_name = 'instance'
),
links AS (SELECT DISTINCT s, p, o FROM triples WHERE datatype IS NULL),
types AS (SELECT s AS node, o AS class FROM links WHERE p = 'rdf:type')"""

MATCH_TRIPLE_PATTERNS = f"""
WITH {DEPOT_GRAPH}
SELECT 1 AS pattern_no, * FROM triples WHERE s = 'i:n0'
UNION ALL SELECT 2, * FROM triples WHERE p = 'dp:worksFor'
UNION ALL SELECT 3, * FROM triples WHERE o = 'i:n0' AND datatype IS NULL
UNION ALL SELECT 4, * FROM triples WHERE s = 'i:n0' AND p = 'dp:handles'
UNION ALL SELECT 5, * FROM triples WHERE s = 'i:n0' AND o = 'dp:site' AND datatype IS NULL
UNION ALL SELECT 6, * FROM triples WHERE (p, o, datatype) = ('dp:active', 'false', 'xsd:boolean')
UNION ALL SELECT 7, * FROM triples
          WHERE (s, p, o) = ('i:n0', 'rdf:type', 'dp:site') AND datatype IS NULL
"""

JOIN_GRAPH_PATTERNS = f"""
WITH {DEPOT_GRAPH}
SELECT DISTINCT sent.s AS shipment, sent.o AS company, located.o AS site, carried.o AS article,
       named.o AS site_name
FROM links sent
JOIN types ON node = sent.o AND class = 'dp:company'
JOIN links located ON located.s = sent.o AND located.p = 'dp:locatedAt'
JOIN links carried ON carried.s = sent.s AND carried.p = 'dp:carries'
LEFT JOIN triples named ON named.s = located.o AND named.p = 'dp:name' AND datatype IS NOT NULL
WHERE sent.p = 'dp:sender' AND sent.o NOT IN (
    SELECT s FROM triples WHERE p = 'dp:active' AND o = 'false' AND datatype = 'xsd:boolean'
)
"""

SEARCH_COMPACT_GRAPH = """
SELECT DISTINCT graph_name, s, p, o, datatype, lang FROM graph_triples
WHERE s = 'i:n0' OR (o = 'i:n0' AND datatype IS NULL)
"""

INSPECT_AMBIGUOUS_ENTITIES = """
WITH quads AS (SELECT DISTINCT s, p, o, datatype, lang, graph_name FROM graph_triples),
entities AS (
    SELECT s AS entity FROM quads
    WHERE graph_name = 'instance' AND p = 'rdf:type' AND datatype IS NULL
    GROUP BY s HAVING count(DISTINCT o) > 1
)
SELECT entity, 'outgoing' AS role, quads.* FROM entities JOIN quads ON s = entity
UNION ALL
SELECT entity, 'incoming', quads.* FROM entities JOIN quads ON o = entity AND datatype IS NULL
"""

SHIPMENTS_OF_INACTIVE_COMPANIES = f"""
WITH {DEPOT_GRAPH},
inactive AS (
    SELECT s AS company FROM triples WHERE (p, o, datatype) = ('dp:active', 'false', 'xsd:boolean')
    EXCEPT SELECT s FROM triples WHERE p = 'owl:sameAs'
)
SELECT company, sent.s AS shipment, carried.o AS article
FROM inactive
JOIN links sent ON sent.o = company AND sent.p = 'dp:sender'
LEFT JOIN links carried ON carried.s = sent.s AND carried.p = 'dp:carries'
"""

EXTRACT_NEIGHBOURHOOD = f"""
WITH RECURSIVE {DEPOT_GRAPH},
reached(s, hops) AS (
    SELECT node, 0 FROM types WHERE class = 'dp:vehicle'
    UNION SELECT o, hops + 1 FROM reached JOIN links USING (s) WHERE hops < 2
)
SELECT triples.*, min(hops) AS hops FROM triples JOIN reached USING (s) GROUP BY ALL
"""

DESCRIBE_ENTITIES = f"""
WITH {DEPOT_GRAPH},
quads AS (
    SELECT graph_name, s, p, o, datatype, lang FROM graph_triples
    UNION SELECT 'schema', s, p, o, NULL, NULL FROM graph_axioms
),
sites AS (SELECT node AS entity FROM types WHERE class = 'dp:site'),
records AS (
    SELECT DISTINCT entity, o AS record FROM sites JOIN quads ON s = entity
    WHERE graph_name = 'prov' AND p = 'd:literalRecord' AND datatype IS NULL
)
SELECT entity, 'outgoing' AS role, quads.* FROM sites JOIN quads ON s = entity
UNION ALL
SELECT entity, 'incoming', quads.* FROM sites JOIN quads ON o = entity AND datatype IS NULL
UNION ALL
SELECT entity, 'record', quads.* FROM records JOIN quads ON s = record AND graph_name = 'prov'
UNION ALL SELECT entity, 'class', quads.*
FROM sites JOIN types ON node = entity JOIN quads ON s = class AND graph_name = 'schema'
"""

RENDER_TURTLE_BLOCKS = rf"""
WITH written AS (
    SELECT DISTINCT graph_name, s, if(p = 'rdf:type', 'a', p) AS verb,
           if(datatype IS NULL, o, {quote_literal("o")} || coalesce('@' || lang, '^^' || datatype)) AS term
    FROM graph_triples
),
by_verb AS (
    SELECT graph_name, s, verb, string_agg(term, E' ,\n\t\t' ORDER BY term) AS terms, count(*) AS n
    FROM written GROUP BY ALL
)
SELECT graph_name, s,
       s || ' ' || string_agg(verb || ' ' || terms, E' ;\n\t' ORDER BY verb) || ' .' AS block_text,
       sum(n)::BIGINT AS triples
FROM by_verb GROUP BY graph_name, s
"""

_UNDECLARED = "t.p NOT IN (SELECT s FROM graph_axioms WHERE p = 'rdf:type')"
_OUTSIDE_DOMAIN = """t.p IN (SELECT s FROM graph_axioms WHERE p = 'rdfs:domain') AND NOT EXISTS (
    FROM graph_axioms a JOIN types ON class = a.o
    WHERE a.p = 'rdfs:domain' AND a.s = t.p AND node = t.s
)"""
_OUTSIDE_RANGE = """t.p IN (SELECT s FROM graph_axioms WHERE p = 'rdfs:range') AND NOT EXISTS (
    FROM graph_axioms a WHERE a.p = 'rdfs:range' AND a.s = t.p AND a.o = t.datatype
) AND NOT EXISTS (
    FROM graph_axioms a JOIN types ON class = a.o
    WHERE a.p = 'rdfs:range' AND a.s = t.p AND node = t.o AND t.datatype IS NULL
)"""

CHECK_CONFORMANCE = f"""
WITH {DEPOT_GRAPH}, facts AS (FROM triples WHERE p <> 'rdf:type')
SELECT *, 'undeclared_class' AS violation FROM triples
WHERE p = 'rdf:type' AND (
    datatype IS NOT NULL
    OR o NOT IN (SELECT s FROM graph_axioms WHERE p = 'rdf:type' AND o = 'owl:Class')
)
UNION ALL SELECT *, 'undeclared_property' FROM facts t WHERE {_UNDECLARED}
UNION ALL SELECT *, 'domain' FROM facts t WHERE {_OUTSIDE_DOMAIN}
UNION ALL SELECT *, 'range' FROM facts t WHERE {_OUTSIDE_RANGE}
"""

CHECK_PROPERTY_VALUES = rf"""
WITH {DEPOT_GRAPH}
SELECT *, 'ill_formed' AS violation FROM triples WHERE NOT CASE datatype
    WHEN 'xsd:integer' THEN regexp_full_match(o, '[+-]?\d+')
    WHEN 'xsd:decimal' THEN regexp_full_match(o, '[+-]?\d*\.?\d*') AND regexp_matches(o, '\d')
    WHEN 'xsd:boolean' THEN o IN ('true', 'false', '1', '0')
    WHEN 'xsd:dateTime' THEN regexp_full_match(o, '\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?')
        AND o[1:4] > '0000' AND o[12:13] < '24' AND o[18:19] < '60'
        AND try_cast(o[1:19] AS TIMESTAMP) IS NOT NULL
END
UNION ALL
SELECT *, 'several_values' FROM triples
WHERE p IN (SELECT s FROM graph_axioms WHERE p = 'rdf:type' AND o = 'owl:FunctionalProperty')
QUALIFY count(*) OVER (PARTITION BY s, p) > 1
"""

MAPPING_COVERAGE = f"""
WITH {DEPOT_GRAPH},
sorted AS (
    SELECT *, if(p = 'rdf:type' AND datatype IS NULL, 'class', 'predicate') AS term_kind,
           if(term_kind = 'class', o, p) AS term
    FROM triples
),
rules AS (
    SELECT if(p = 'map:class', 'class', 'predicate') AS term_kind, s AS term, p AS rule, o AS target
    FROM graph_axioms WHERE p IN ('map:class', 'map:property', 'map:inverse')
)
SELECT term_kind, term, count(*) AS triples,
       coalesce((
           SELECT list(DISTINCT target ORDER BY target) FROM rules r
           WHERE r.term_kind = t.term_kind AND r.term = t.term
       ), []) AS targets,
       count(*) FILTER (NOT EXISTS (
           FROM rules r WHERE r.term_kind = t.term_kind AND r.term = t.term
               AND (rule <> 'map:inverse' OR datatype IS NULL)
       )) AS lost_triples
FROM sorted t GROUP BY term_kind, term
"""

REBUILD_MAPPED_GRAPH = rf"""
WITH source AS (
    SELECT * REPLACE (if(datatype IS NULL, o, replace(o, '\240\', '')) AS o)
    FROM graph_triples WHERE graph_name = 'instance'
),
mapped AS (
    SELECT t.s, t.p, a.o, datatype, lang FROM source t JOIN graph_axioms a ON a.s = t.o
    WHERE a.p = 'map:class' AND t.p = 'rdf:type' AND datatype IS NULL
    UNION
    SELECT t.s, a.o, t.o, datatype, lang FROM source t JOIN graph_axioms a ON a.s = t.p
    WHERE a.p = 'map:property'
    UNION
    SELECT t.o, a.o, t.s, datatype, lang FROM source t JOIN graph_axioms a ON a.s = t.p
    WHERE a.p = 'map:inverse' AND datatype IS NULL
),
types AS (SELECT s AS node, o AS class FROM mapped WHERE p = 'rdf:type' AND datatype IS NULL)
SELECT *, CASE WHEN p = 'rdf:type' THEN NULL WHEN {_UNDECLARED} THEN 'undeclared'
               WHEN {_OUTSIDE_DOMAIN} THEN 'domain' WHEN {_OUTSIDE_RANGE} THEN 'range'
          END AS violation
FROM mapped t
"""

CLASS_PROPERTY_STATISTICS = f"""
WITH {DEPOT_GRAPH}
SELECT coalesce(own.class, 'untyped') AS subject_class, p,
       coalesce(datatype, other.class, 'untyped') AS object_type, count(*) AS triples,
       count(DISTINCT s) AS subjects, count(DISTINCT json_array(o, datatype, lang)) AS objects
FROM triples LEFT JOIN types own ON own.node = s
LEFT JOIN types other ON other.node = if(datatype IS NULL, o, NULL)
WHERE p <> 'rdf:type' GROUP BY ALL
"""

REBUILD_ROWS_FROM_GRAPH = f"""
WITH {DEPOT_GRAPH},
chosen AS (
    SELECT s AS node, p, min(o) AS least, list(DISTINCT o ORDER BY o) AS texts FROM triples
    WHERE if(datatype IS NULL, p IN ('dp:sender', 'dp:carries'),
             p IN ('dp:code', 'dp:weight', 'dp:units', 'dp:opened'))
    GROUP BY ALL
)
SELECT node AS s, min(least) FILTER (p = 'dp:code') AS code,
       min(least) FILTER (p = 'dp:weight') AS weight, min(least) FILTER (p = 'dp:units') AS units,
       min(least) FILTER (p = 'dp:opened') AS opened, min(least) FILTER (p = 'dp:sender') AS sender,
       coalesce(min(texts) FILTER (p = 'dp:carries'), []) AS carries,
       (count(*) FILTER (p <> 'dp:carries' AND len(texts) > 1))::INT AS conflicts
FROM types LEFT JOIN chosen USING (node) WHERE class = 'dp:shipment' GROUP BY node
"""

TRACE_LITERAL_LINEAGE = f"""
WITH {DEPOT_GRAPH},
prov AS (FROM graph_triples WHERE graph_name = 'prov' AND datatype IS NULL),
origins AS (
    SELECT DISTINCT has.s, uses.o AS p, lies.o AS column_node, owner.o AS table_node
    FROM prov has JOIN prov uses ON uses.s = has.o AND uses.p = 'd:usingPred'
    JOIN prov lies ON lies.s = has.o AND lies.p = 'd:valInColumn'
    LEFT JOIN prov owner ON owner.s = lies.o AND owner.p = 'd:table'
    WHERE has.p = 'd:literalRecord'
)
SELECT s, p, column_node, table_node, count(*) AS literals
FROM triples LEFT JOIN origins USING (s, p) WHERE datatype IS NOT NULL GROUP BY ALL
"""
