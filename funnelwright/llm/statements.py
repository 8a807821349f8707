"""DuckDB reference implementations of the queries expressible in SQL. Not designed to scale."""

JACCARD_CLUSTERS_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[place:place + 4], ' ') AS shingle
    FROM (
        SELECT doc_id, words, unnest(generate_series(1, greatest(len(words) - 4, 1))) AS place
        FROM words WHERE len(words) > 0)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), intersections AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT one, other
    FROM intersections JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 80 * (a.n_shingles + b.n_shingles - shared)
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, other FROM reachable JOIN links ON one = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id
FROM reachable JOIN sizes USING (doc_id) GROUP BY ALL
"""

MOST_SIMILAR_DOCUMENTS_SQL = r"""
WITH postings AS (
    SELECT doc_id, term, count(*) AS frequency
    FROM (
        SELECT doc_id, unnest(regexp_extract_all(lower(text), '[\pL\pN]+')) AS term FROM documents)
    GROUP BY ALL
), corpus AS (
    SELECT count(*) AS n_docs, (SELECT sum(frequency) FROM postings) / count(*) AS mean_length
    FROM documents
), measured AS (
    SELECT *, count(*) OVER (PARTITION BY term) AS holders,
        sum(frequency) OVER (PARTITION BY doc_id) AS length
    FROM postings, corpus
), scores AS (
    SELECT queries.doc_id AS query_id, found.doc_id,
        sum(ln(1 + (n_docs - holders + 0.5) / (holders + 0.5)) * found.frequency * 2.2
            / (found.frequency + 1.2 * (0.25 + 0.75 * length / mean_length))) AS score
    FROM postings queries JOIN measured found USING (term)
    WHERE queries.doc_id % 50 = 0 GROUP BY ALL
)
SELECT query_id,
    CAST(row_number() OVER (PARTITION BY query_id ORDER BY round(score, 7) DESC, doc_id) AS INTEGER)
        AS rank,
    doc_id, score
FROM scores QUALIFY rank <= 10
"""
