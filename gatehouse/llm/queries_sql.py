"""DuckDB equivalents of the corpus queries that can be expressed entirely in SQL."""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), ranked AS (
    SELECT *, payload_bytes >= 100 AND row_number() OVER alike > 1 AS repeats, first(page_id) OVER alike AS original
    FROM payloads
    WINDOW alike AS (PARTITION BY payload_digest ORDER BY page_id NULLS LAST)
)
SELECT page_id, payload_bytes, payload_digest,
    CASE WHEN repeats THEN 'revisit' ELSE 'response' END AS record_type,
    CASE WHEN repeats THEN original END AS refers_to
FROM ranked
"""
