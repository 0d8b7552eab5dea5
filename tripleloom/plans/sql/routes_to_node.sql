WITH RECURSIVE levels (hops, nodes, seen) AS (
    SELECT 0::BIGINT, ['{kg}city_capital'], ['{kg}city_capital']
    UNION ALL
    SELECT hops + 1, list(DISTINCT s), any_value(seen) || list(DISTINCT s)
    FROM levels JOIN links ON list_contains(nodes, o) AND NOT list_contains(seen, s)
    GROUP BY hops
),
distances AS (SELECT unnest(nodes) AS node, hops FROM levels),
exits AS (
    SELECT s, p, o, own.hops
    FROM links
    JOIN distances own ON own.node = s
    JOIN distances nearer ON nearer.node = o AND nearer.hops = own.hops - 1
    QUALIFY row_number() OVER (PARTITION BY s ORDER BY p, o) = 1
),
routes (subject, position, s, p, o, length) AS (
    SELECT s, 1::BIGINT, s, p, o, hops FROM exits WHERE s IN (SELECT subject FROM asked_subjects)
    UNION ALL
    SELECT subject, position + 1, exits.s, exits.p, exits.o, length
    FROM routes JOIN exits ON exits.s = routes.o
)
SELECT * FROM routes
