SELECT (row_number() OVER (ORDER BY count(*), o, o_kind, o_dt, o_lang))::INTEGER AS position,
    o AS class, o_kind AS class_kind, count(*) AS instances
FROM graph WHERE p = '{rdf}type'
GROUP BY o, o_kind, o_dt, o_lang
ORDER BY 1 LIMIT 100
