WITH listed (section, item, value, weight) AS (
    SELECT 'classes', g.o, n.label, 0
    FROM graph g LEFT JOIN named n ON n.s = if(g.o_kind <> 3, g.o, NULL)
    WHERE g.p = '{rdf}type'
    UNION
    SELECT 'used_properties', g.p, n.label, 0 FROM graph g LEFT JOIN named n ON n.s = g.p
    UNION
    (SELECT 'top_predicates', p, count(*)::VARCHAR, count(*) FROM graph GROUP BY p
     ORDER BY count(*) DESC, p LIMIT 100)
)
SELECT section,
    row_number() OVER (PARTITION BY section ORDER BY weight DESC, item, value NULLS FIRST) AS position,
    item, value,
    regexp_replace(
        '| ' || replace(item, '|', '\|') || ' | ' || replace(coalesce(value, ''), '|', '\|') || ' |',
        '[\r\n]', ' ', 'g') AS line
FROM listed
