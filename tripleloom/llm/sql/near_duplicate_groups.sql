WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS n
    FROM (SELECT DISTINCT doc_id, unnest([array_to_string(words[i : i + 4], ' ')
                                          FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
          FROM texts WHERE len(words) > 0)
), links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY one, other, a.n, b.n HAVING 100 * count(*) >= 85 * (a.n + b.n - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, links.other FROM reached JOIN links ON reached.other = links.one
)
SELECT doc_id, coalesce(n, 0) AS n_shingles, min(other) AS component_id, min(other) = doc_id AS kept
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, n FROM shingles) USING (doc_id)
GROUP BY doc_id, n
