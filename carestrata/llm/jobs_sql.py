"""DuckDB reference queries for selected corpus jobs. They use brute-force comparison, so only suit small tables."""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT DISTINCT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS weights
    FROM embeddings
    WHERE vec_id IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id,
           coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(q.weights, c.weights)]), 0)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload FROM pages WHERE page_id IS NOT NULL
), records AS (
    SELECT *, if(strlen(payload) >= 1000, nullif(max(page_id) OVER (PARTITION BY payload), page_id), NULL) AS refers_to
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM records
"""

NEAR_DUPLICATE_CLASSES = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(lower(coalesce(text, '')), '[^\s\p{Z}]+') AS words
    FROM documents WHERE doc_id IS NOT NULL
), grams AS (
    SELECT doc_id, [words[i + 1 : i + 5] FOR i IN range(greatest(len(words) - 4, 1))] AS grams FROM split
), sets AS (
    SELECT doc_id, list_sort(list_distinct([gram::VARCHAR FOR gram IN grams])) AS shingles FROM grams
), members AS (
    SELECT doc_id, shingles, min(doc_id) OVER (PARTITION BY shingles) AS text_id FROM sets
), postings AS (
    SELECT text_id, n_rows, len(shingles) AS size, unnest(shingles) AS shingle
    FROM (SELECT text_id, shingles, count(*) AS n_rows FROM members GROUP BY ALL)
), links AS MATERIALIZED (
    SELECT a.text_id, b.text_id AS partner, b.n_rows
    FROM postings a JOIN postings b USING (shingle)
    GROUP BY a.text_id, b.text_id, b.n_rows, a.size, b.size
    HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
), reached AS (
    SELECT text_id, partner FROM links
    UNION
    SELECT reached.text_id, links.partner FROM reached JOIN links ON reached.partner = links.text_id
)
SELECT doc_id, class_id, n_links, text_id
FROM members
JOIN (SELECT text_id, min(partner) AS class_id FROM reached GROUP BY ALL) USING (text_id)
JOIN (SELECT text_id, sum(n_rows)::BIGINT - 1 AS n_links FROM links GROUP BY ALL) USING (text_id)
"""
