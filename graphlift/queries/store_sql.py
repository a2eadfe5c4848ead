"""DuckDB reference SQL for the jobs in :mod:`graphlift.queries.store`.

These queries determine visibility by checking for a later retraction, whereas the library uses an
aggregation.
"""

from graphlift.queries.catalog_sql import DERIVE_ONTOLOGY
from graphlift.queries.exports_sql import format_iri, quote_literal
from graphlift.queries.lifting_sql import SHOP_GRAPH, format_iso_datetime

_CONTENT = "sub, pred, kind, obj, val_text, val_int, val_ts, lang"
_STATEMENT = f"{_CONTENT}, graph_id"
_NEXT_VERSION = "(SELECT coalesce(max(version_no), 0) + 1 FROM quad_log)"
_INSTANCE = "(SELECT id FROM uris WHERE uri = 'instance')"
_STAGING = "(SELECT id FROM uris WHERE uri = 'staging')"
_KEYED_LOG = f"SELECT *, json_array({_STATEMENT}) AS statement FROM quad_log"


def _visible_quads_sql(condition: str = "true") -> str:
    return f"""(
    WITH counted AS ({_KEYED_LOG} WHERE {condition})
    SELECT {_STATEMENT}, max(version_no) AS lastver FROM counted a
    WHERE added AND NOT EXISTS (
        FROM counted r
        WHERE NOT r.added AND r.statement = a.statement AND r.version_no >= a.version_no
    )
    GROUP BY ALL
)"""


def readable(relation: str) -> str:
    """Build a subquery that decodes ids to IRIs, dropping rows with any unknown id."""
    return f"""(
    SELECT q.* EXCLUDE (graph_id) REPLACE (s.uri AS sub, p.uri AS pred, o.uri AS obj),
           g.uri AS graph_name
    FROM {relation} q JOIN uris s ON s.id = q.sub JOIN uris p ON p.id = q.pred
    JOIN uris g ON g.id = q.graph_id LEFT JOIN uris o ON o.id = q.obj
    WHERE q.obj IS NULL OR o.id IS NOT NULL
)"""


def validated_changes_sql(changes: str) -> str:
    """Build a subquery that adds a rejection ``reason`` and typed value columns to changes."""
    return rf"""(
    SELECT * REPLACE (if(kind = 'text', lang, NULL) AS lang),
        CASE
        WHEN op IS NULL OR op NOT IN ('insert', 'delete') THEN 'bad_op'
        WHEN kind IS NULL OR kind NOT IN ('uri', 'text', 'int', 'date', 'literal') THEN 'bad_kind'
        WHEN (sub || pred || val || graph_name || version_no) IS NULL THEN 'null_term'
        WHEN kind = 'text' AND (lang IS NULL OR length(lang) > 7) THEN 'bad_lang'
        WHEN kind = 'int' AND NOT (
            regexp_full_match(val, '[+-]?[0-9]+') AND try_cast(val AS BIGINT) IS NOT NULL
        ) THEN 'bad_int'
        WHEN kind = 'date' AND NOT (
            regexp_full_match(val, '\d{{4}}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{{1,6}})?')
            AND val[1:4] > '0000' AND val[12:13] < '24' AND val[18:19] < '60'
            AND try_cast(val AS TIMESTAMP) IS NOT NULL
        ) THEN 'bad_date' END AS reason,
        if(kind = 'uri', val, NULL) AS obj,
        if(kind IN ('text', 'literal'), val, NULL) AS val_text,
        if(kind = 'int', try_cast(val AS BIGINT), NULL) AS val_int,
        if(kind = 'date', try_cast(val AS TIMESTAMP), NULL) AS val_ts
    FROM {changes}
)"""


CURRENT_QUADS = f"FROM {_visible_quads_sql()}"

_VISIBLE_LINKS = """(
    SELECT DISTINCT sub, pred, obj, graph_id FROM quad_log a
    WHERE kind = 'uri' AND obj IS NOT NULL AND added AND NOT EXISTS (
        FROM quad_log r WHERE r.kind = 'uri' AND NOT r.added AND r.version_no >= a.version_no
            AND r.sub = a.sub AND r.pred = a.pred AND r.obj = a.obj AND r.graph_id = a.graph_id
    )
)"""

DECODE_CURRENT_QUADS = f"FROM {readable(_VISIBLE_LINKS)}"

LAST_VERSION = (
    f"SELECT {_NEXT_VERSION} - 1 AS lastver, {_NEXT_VERSION}::BIGINT AS next_version"
)

GRAPH_AS_OF_VERSION = f"""
SELECT {_CONTENT}, graph_name, lastver FROM {readable(_visible_quads_sql("version_no <= 100"))}
"""

DIFF_VERSIONS = f"""
WITH earlier AS (SELECT {_STATEMENT} FROM {_visible_quads_sql("version_no <= 100")}),
later AS (SELECT {_STATEMENT} FROM {_visible_quads_sql("version_no <= 150")})
SELECT *, 'added' AS effect FROM (FROM later EXCEPT FROM earlier)
UNION ALL SELECT *, 'removed' FROM (FROM earlier EXCEPT FROM later)
"""

STATEMENT_LIFETIMES = f"""
WITH keyed AS ({_KEYED_LOG}),
assertions AS (
    SELECT *, (
        SELECT min(version_no) FROM keyed r
        WHERE NOT r.added AND r.statement = a.statement AND r.version_no >= a.version_no
    ) AS valid_to
    FROM keyed a WHERE added
)
SELECT {_STATEMENT}, min(version_no) AS valid_from, valid_to FROM assertions
WHERE valid_to IS DISTINCT FROM version_no GROUP BY ALL
"""

VERSION_GROWTH = f"""
WITH commits AS (
    SELECT graph_id, version_no, count(*) FILTER (added) AS assertions,
           count(*) FILTER (NOT added) AS retractions
    FROM quad_log GROUP BY ALL
)
SELECT commits.*, count(*) FILTER (valid_from = version_no) AS appeared,
       count(*) FILTER (valid_to = version_no) AS vanished,
       count(*) FILTER (valid_from <= version_no AND coalesce(valid_to > version_no, true))
           AS visible
FROM commits LEFT JOIN ({STATEMENT_LIFETIMES}) USING (graph_id) GROUP BY ALL
"""

AUDIT_STORE = f"""
WITH uses AS (
    SELECT id, count(*) AS log_rows
    FROM (SELECT unnest(list_distinct([sub, pred, obj, graph_id])) AS id FROM quad_log) GROUP BY id
),
needed AS (SELECT unnest(list_distinct([sub, pred, obj, graph_id])) FROM {_visible_quads_sql()})
SELECT id, CASE WHEN uri IS NULL THEN 'missing' WHEN uses.log_rows IS NULL THEN 'unused'
                ELSE 'history_only' END AS finding,
       uri, coalesce(uses.log_rows, 0) AS log_rows
FROM uses FULL JOIN uris USING (id) WHERE uri IS NULL OR id NOT IN (FROM needed)
"""

REJECT_INVALID_CHANGES = f"""
SELECT change_id, reason, count(*) AS deliveries FROM {validated_changes_sql("quad_changes")}
WHERE reason IS NOT NULL GROUP BY ALL
"""

REGISTER_URIS_WEEKLY = """
WITH wanted AS (
    SELECT unnest([sub, pred, graph_name, if(kind = 'uri', val, NULL)]) AS uri, sent_at
    FROM quad_changes WHERE op = 'insert'
)
SELECT uri, date_trunc('week', min(sent_at))::DATE AS week
FROM wanted ANTI JOIN uris USING (uri) WHERE uri IS NOT NULL GROUP BY uri
"""

APPLY_CHANGE_CALLS = f"""
WITH calls AS (FROM {validated_changes_sql("quad_changes")} WHERE reason IS NULL),
uses AS (
    SELECT change_id, op, unnest(list_distinct([sub, pred, obj, graph_name])) AS uri FROM calls
)
SELECT {_CONTENT}, graph_name, version_no, op = 'insert' AS added FROM calls
WHERE change_id NOT IN (
    SELECT change_id FROM uses d
    WHERE op = 'delete' AND uri NOT IN (SELECT uri FROM uris) AND NOT EXISTS (
        FROM uses i WHERE i.op = 'insert' AND i.uri = d.uri AND i.change_id < d.change_id
    )
)
EXCEPT SELECT {_CONTENT}, graph_name, version_no, added FROM {readable("quad_log")}
"""


def _insert_changes_sql(triples: str) -> str:
    return validated_changes_sql(f"""(
    SELECT 'insert' AS op, s AS sub, p AS pred, o AS val, coalesce(lang, 'en') AS lang, graph_name,
           {_NEXT_VERSION} AS version_no,
           CASE WHEN datatype IS NULL THEN 'uri' WHEN datatype = 'xsd:integer' THEN 'int'
                WHEN datatype = 'xsd:dateTime' THEN 'date' WHEN datatype = 'xsd:string' THEN 'text'
                ELSE 'literal' END AS kind
    FROM {triples}
)""")


COMMIT_GRAPH_VERSION = f"""
SELECT DISTINCT {_CONTENT}, graph_name, version_no FROM {_insert_changes_sql("graph_triples")}
WHERE reason IS NULL
"""

LOAD_DATABASE_INTO_STORE = f"""
WITH {SHOP_GRAPH},
triples AS (
    SELECT s, p, o, NULL AS lang, 'instance' AS graph_name,
           if(p IN ('db:src_customer%24tag_list', 'db:src_product%24barcode'), 'other', datatype)
               AS datatype
    FROM instance_graph
)
SELECT {_CONTENT}, graph_name, version_no FROM {_insert_changes_sql("triples")} WHERE reason IS NULL
"""

SYNC_DATABASE_TO_STORE = f"""
WITH wanted AS (SELECT {_CONTENT} FROM ({LOAD_DATABASE_INTO_STORE})),
held AS (
    SELECT {_CONTENT} FROM {readable(_visible_quads_sql())}
    WHERE graph_name = 'instance' AND (pred = 'rdf:type' OR starts_with(pred, 'db:'))
)
SELECT *, true AS added, {_NEXT_VERSION} AS version_no FROM (FROM wanted EXCEPT FROM held)
UNION ALL SELECT *, false, {_NEXT_VERSION} FROM (FROM held EXCEPT FROM wanted)
"""

UPSERT_STAGING_GRAPH = f"""
WITH staged AS (SELECT {_CONTENT} FROM {_visible_quads_sql()} WHERE graph_id = {_STAGING}),
held AS (
    SELECT {_CONTENT} FROM {_visible_quads_sql()} SEMI JOIN staged USING (sub, pred)
    WHERE graph_id = {_INSTANCE}
)
SELECT {_CONTENT}, {_INSTANCE} AS graph_id, added, {_NEXT_VERSION} AS version_no
FROM (
    SELECT *, true AS added FROM (FROM staged EXCEPT FROM held)
    UNION ALL SELECT *, false FROM (FROM held EXCEPT FROM staged)
)
WHERE {_INSTANCE} IS NOT NULL
"""

RETRACT_SUPERSEDED_VALUES = f"""
SELECT *, max(lastver) OVER (PARTITION BY graph_id, sub, pred, lang) AS superseded_at,
       {_NEXT_VERSION} AS version_no
FROM {_visible_quads_sql("kind <> 'uri'")} QUALIFY lastver < superseded_at
"""

_ROLLBACK_CONDITION = f"""graph_id = {_INSTANCE}
    AND version_no = (SELECT max(version_no) FROM quad_log WHERE graph_id = {_INSTANCE})"""

ROLLBACK_VERSION = f"""
SELECT {_STATEMENT}, max(old) AS lastver_before, max(new) AS lastver_after,
       CASE WHEN lastver_before IS NULL THEN 'reappeared' WHEN lastver_after IS NULL THEN 'vanished'
            ELSE 'rewound' END AS effect
FROM (
    SELECT {_STATEMENT}, lastver AS old, NULL AS new FROM {_visible_quads_sql()}
    UNION ALL SELECT {_STATEMENT}, NULL, lastver FROM {_visible_quads_sql(f"({_ROLLBACK_CONDITION}) IS NOT TRUE")}
)
GROUP BY {_STATEMENT} HAVING lastver_before IS DISTINCT FROM lastver_after
"""

COMPACT_LOG = f"""
FROM quad_log WHERE version_no > 150 UNION ALL SELECT *, true FROM {_visible_quads_sql("version_no <= 150")}
"""


def _iri_term_sql(column: str) -> str:
    return format_iri(f"if({column} = '', 'owl:Nothing', {column})")


_OBJECT_TERM = f"""CASE kind
    WHEN 'uri' THEN {_iri_term_sql("obj")}
    WHEN 'text' THEN {quote_literal("val_text")} || coalesce('@' || lang, '')
    WHEN 'literal' THEN {quote_literal("val_text")}
    WHEN 'int' THEN '"' || val_int || '"^^' || {format_iri("'xsd:integer'")}
    WHEN 'date' THEN '"' || {format_iso_datetime("val_ts")} || '"^^' || {format_iri("'xsd:dateTime'")}
END"""

EXPORT_STORE_NQUADS = f"""
SELECT DISTINCT {_iri_term_sql("sub")} || ' ' || {_iri_term_sql("pred")} || ' ' || {_OBJECT_TERM} || ' '
                || {_iri_term_sql("graph_name")} || ' .' AS line_text
FROM {readable(_visible_quads_sql())} WHERE line_text IS NOT NULL
"""


def _repair_namespace_sql(column: str) -> str:
    return f"regexp_replace(regexp_replace({column}, '^_:', 'i:'), '^dataset:', 'd:')"


QUERY_STORE_IN_SQL = rf"""
WITH cleaned AS (
    SELECT q.* REPLACE (
               {_repair_namespace_sql("s.uri")} AS sub, {_repair_namespace_sql("p.uri")} AS pred,
               {_repair_namespace_sql("o.uri")} AS obj, replace(val_text, '\240\', '') AS val_text
           ),
           g.uri AS graph_name
    FROM {_visible_quads_sql()} q JOIN uris s ON s.id = q.sub JOIN uris p ON p.id = q.pred
    JOIN uris g ON g.id = q.graph_id LEFT JOIN uris o ON o.id = q.obj
),
terms AS (
    SELECT graph_name, {_iri_term_sql("sub")} AS s_term, {_iri_term_sql("pred")} AS p_term,
           {_OBJECT_TERM} AS o_term, lastver
    FROM cleaned
),
labels AS (
    SELECT {_iri_term_sql("s")} AS p_term, o AS p_label FROM ({DERIVE_ONTOLOGY})
    WHERE db_name = 'shop' AND p = 'rdfs:label'
)
SELECT graph_name, s_term, p_term, o_term, p_label,
       regexp_matches(o_term, '^<https?://') AS is_http, max(lastver) AS lastver
FROM terms LEFT JOIN labels USING (p_term) WHERE o_term IS NOT NULL GROUP BY ALL
"""

EXPAND_PREFIXES = """
SELECT id, uri,
       CASE WHEN uri LIKE 'i:%' THEN 'http://example.org/instance#' || substr(uri, 3)
            WHEN uri LIKE 'db:%' THEN 'http://example.org/shop#' || substr(uri, 4)
            WHEN uri LIKE 'd:%' THEN 'http://example.org/dataset#' || substr(uri, 3)
            ELSE uri END AS expanded,
       regexp_matches(expanded, '^https?://') AS is_http
FROM uris
"""
