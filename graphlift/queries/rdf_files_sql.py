"""DuckDB reference queries for jobs in :mod:`graphlift.queries.rdf_files`.

The jobs that parse RDF are tested against a sequential reader instead.
"""

CHUNK_SEQUENCE_GAPS = r"""
WITH chunks AS (
    SELECT DISTINCT regexp_extract(file_path, '(?s)^(.*)-\d+\.ttl$', 1) AS stem,
           regexp_extract(file_path, '-(\d+)\.ttl$', 1)::BIGINT AS number
    FROM rdf_lines WHERE regexp_matches(file_path, '-\d{1,18}\.ttl$')
)
SELECT stem, lag(number, 1, -1) OVER (PARTITION BY stem ORDER BY number) + 1 AS first_missing,
       number - 1 AS last_missing,
       count(*) OVER (PARTITION BY stem ORDER BY number DESC) AS chunks_after
FROM chunks QUALIFY first_missing <= last_missing
"""
