SELECT o AS class, o_kind AS class_kind, o_dt AS class_dt, o_lang AS class_lang, count(*) AS instances
FROM graph WHERE p = '{rdf}type'
GROUP BY ALL
