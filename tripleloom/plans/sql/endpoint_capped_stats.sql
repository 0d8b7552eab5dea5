SELECT endpoint, 'unique_subjects' AS measure, NULL::VARCHAR AS class,
    least(count(DISTINCT s), 1000) AS value
FROM remote GROUP BY endpoint
UNION ALL
SELECT endpoint, 'unique_predicates', NULL, least(count(DISTINCT p), 1000)
FROM remote GROUP BY endpoint
UNION ALL
SELECT endpoint, 'unique_objects', NULL, least(count(DISTINCT (o, o_kind, o_dt, o_lang)), 1000)
FROM remote GROUP BY endpoint
UNION ALL
SELECT endpoint, 'class_freq', o, count(*)
FROM remote WHERE p = '{rdf}type'
GROUP BY endpoint, o, o_kind, o_dt, o_lang
QUALIFY row_number() OVER (PARTITION BY endpoint ORDER BY o, o_kind, o_dt, o_lang) <= 100
