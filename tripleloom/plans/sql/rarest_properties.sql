SELECT (row_number() OVER (ORDER BY count(*), p))::INTEGER AS position,
    p AS predicate, count(*) AS triples
FROM graph GROUP BY p
ORDER BY 1 LIMIT 100
