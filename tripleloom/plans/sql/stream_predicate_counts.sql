SELECT p AS predicate,
    count(DISTINCT arrival_id) AS messages,
    count(DISTINCT (s, o, o_kind, o_dt, o_lang)) AS triples
FROM (SELECT * EXCLUDE (sent_at) FROM triple_arrivals)
WHERE COLUMNS(*) IS NOT NULL
GROUP BY p
