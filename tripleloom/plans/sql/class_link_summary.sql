SELECT a.class AS subject_class, g.p AS predicate, g.o_kind = 3 AS to_literal,
    if(g.o_kind = 3, g.o_dt, b.class) AS object_type, count(*) AS triples
FROM graph g
LEFT JOIN typed a ON a.s = g.s
LEFT JOIN typed b ON b.s = if(g.o_kind <> 3, g.o, NULL)
WHERE g.p <> '{rdf}type'
GROUP BY ALL
