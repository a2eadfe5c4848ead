"""DuckDB reference SQL for the jobs in :mod:`graphlift.queries.reasoning`."""

from graphlift.queries.graphs_sql import DEPOT_GRAPH

INFER_TYPES = f"""
WITH RECURSIVE {DEPOT_GRAPH},
member(s, class_iri, distance) USING KEY (s, class_iri) AS (
    SELECT node, class, 0 FROM types
    UNION ALL
    SELECT m.s, a.o, distance + 1
    FROM member m JOIN graph_axioms a ON a.s = class_iri AND a.p = 'rdfs:subClassOf'
    WHERE (m.s, a.o) NOT IN (SELECT s, class_iri FROM recurring.member)
)
FROM member
"""

TRANSITIVE_PROPERTY_CLOSURE = f"""
WITH RECURSIVE {DEPOT_GRAPH},
paths(p, s, o, hops) USING KEY (p, s, o) AS (
    SELECT p, s, o, 1 FROM links
    WHERE p IN (SELECT s FROM graph_axioms WHERE p = 'rdf:type' AND o = 'owl:TransitiveProperty')
    UNION ALL
    SELECT w.p, w.s, l.o, hops + 1 FROM paths w JOIN links l ON l.p = w.p AND l.s = w.o
    WHERE (w.p, w.s, l.o) NOT IN (SELECT p, s, o FROM recurring.paths)
)
FROM paths
"""

MERGE_SAME_AS = f"""
WITH RECURSIVE {DEPOT_GRAPH},
declared AS (FROM links WHERE p = 'owl:sameAs' AND 'i:unknown' NOT IN (s, o)),
same(a, b) AS (SELECT s, o FROM declared UNION SELECT o, s FROM declared),
joined(iri, other) AS (FROM same UNION SELECT iri, b FROM joined JOIN same ON a = other),
names AS (SELECT iri, min(other) AS canonical FROM joined GROUP BY iri)
SELECT coalesce(own.canonical, t.s) AS s, p, coalesce(target.canonical, t.o) AS o, datatype, lang,
       count(*) AS merged_from
FROM triples t LEFT JOIN names own ON own.iri = t.s
LEFT JOIN names target ON target.iri = if(datatype IS NULL, t.o, NULL)
WHERE p <> 'owl:sameAs' GROUP BY ALL
"""

RANK_ENTITIES = f"""
WITH RECURSIVE {DEPOT_GRAPH},
pairs AS (SELECT DISTINCT s, o FROM links WHERE p NOT IN ('rdf:type', 'owl:sameAs')),
edges AS (SELECT *, count(*) OVER (PARTITION BY s) AS degree FROM pairs),
nodes AS (
    SELECT iri, count(*) OVER () AS n FROM (SELECT s AS iri FROM pairs UNION SELECT o FROM pairs)
),
scores(iri, score, iteration) AS (
    SELECT iri, 1 / n, 0 FROM nodes
    UNION ALL
    SELECT iri, 0.15 / n + 0.85 * (coalesce(received, 0) + (
               SELECT coalesce(sum(score), 0) FROM scores WHERE iri NOT IN (SELECT s FROM pairs)
           ) / n), iteration + 1
    FROM scores JOIN nodes USING (iri) LEFT JOIN (
        SELECT o AS iri, sum(score / degree) AS received
        FROM scores JOIN edges ON s = iri GROUP BY o
    ) USING (iri)
    WHERE iteration < 20
)
SELECT iri, score FROM scores WHERE iteration = 20
"""

DERIVE_BY_RECURSIVE_RULES = f"""
WITH RECURSIVE {DEPOT_GRAPH},
facts AS (FROM links UNION SELECT s, p, o FROM graph_axioms),
member(s, o) AS (
    SELECT s, o FROM facts WHERE p = 'rdf:type'
    UNION SELECT m.s, f.o FROM member m JOIN facts f ON f.s = m.o AND f.p = 'rdfs:subClassOf'
),
owns(s, o) AS (SELECT o, s FROM facts WHERE p = 'dp:owner'),
controls(s, o) AS (FROM owns UNION SELECT c.s, owns.o FROM controls c JOIN owns ON owns.s = c.o),
derived(s, p, o) AS (
    SELECT s, 'rdf:type', o FROM member UNION SELECT s, 'dp:controls', o FROM controls
    UNION
    SELECT f.s, 'dp:answersTo', c.s FROM facts f JOIN controls c USING (o) WHERE p = 'dp:worksFor'
)
SELECT *, NULL::TEXT AS datatype, NULL::TEXT AS lang FROM (FROM derived EXCEPT FROM facts)
"""
