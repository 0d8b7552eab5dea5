WITH merged AS (
    FROM graph
    UNION
    SELECT s, p, o, o_kind, o_dt, o_lang FROM triple_arrivals
    WHERE s || p || o || o_kind || o_dt || o_lang IS NOT NULL
),
sizes (measure, amount) AS (
    SELECT 'triple_count', count(*) FROM merged
    UNION ALL SELECT 'unique_subjects', count(DISTINCT s) FROM merged
    UNION ALL SELECT 'unique_predicates', count(DISTINCT p) FROM merged
    UNION ALL SELECT 'unique_objects', count(DISTINCT (o, o_kind, o_dt, o_lang)) FROM merged
)
SELECT 'class_instances' AS measure, o AS item, o_kind AS item_kind, o_dt AS item_dt,
    o_lang AS item_lang, count(*) AS amount
FROM merged WHERE p = '{rdf}type' GROUP BY o, o_kind, o_dt, o_lang
UNION ALL SELECT 'predicate_triples', p, NULL, NULL, NULL, count(*) FROM merged GROUP BY p
UNION ALL SELECT measure, NULL, NULL, NULL, NULL, amount FROM sizes
