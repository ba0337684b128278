"""DuckDB SQL reference queries that reproduce the exact results of ``plans``, for use in tests."""

EXACT_DUPLICATES = """
WITH normalised AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                                 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM normalised
WINDOW same AS (PARTITION BY text)
"""

ARCHIVED_PAGES = """
WITH payloads AS (SELECT page_id, url, coalesce(html, '') AS payload FROM pages),
firsts AS (
    SELECT *, CASE WHEN strlen(payload) >= 100
                   THEN nullif(min(page_id) OVER (PARTITION BY payload), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM firsts
"""
