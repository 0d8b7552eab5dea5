(
    SELECT 'oldest_customers' AS query, s AS node, min(o) AS value, false AS failed
    FROM typed JOIN valued USING (s)
    WHERE class = '{kg}Customer' AND p = '{kg}birthDate' AND on_day IS NOT NULL
    GROUP BY s
    ORDER BY min(on_day), NOT starts_with(s, '_:'), s LIMIT 5
)
UNION
SELECT 'frequent_buyers', buyer.o, count(DISTINCT item.o)::VARCHAR, false
FROM valued placed
JOIN links buyer ON buyer.s = placed.s AND buyer.p = '{kg}orderedBy'
JOIN links item ON item.s = placed.s AND item.p = '{kg}contains'
WHERE placed.p = '{kg}orderDate' AND date_trunc('month', placed.instant) = '2024-06-01'
GROUP BY buyer.o HAVING count(DISTINCT item.o) > 3
UNION
SELECT 'monthly_revenue', ltrim(placed.o[6:7], '0'),
    sum(floor(total.number))::BIGINT::VARCHAR, false
FROM valued placed JOIN valued total ON total.s = placed.s AND total.p = '{kg}total'
WHERE placed.p = '{kg}orderDate' AND coalesce(placed.instant, placed.on_day) IS NOT NULL
    AND starts_with(placed.o, '2024') AND total.number >= 0 AND total.number < 1000000
GROUP BY placed.o[6:7]
UNION
(
    SELECT 'runner_up_cities', o, count(*)::VARCHAR, false FROM graph
    WHERE p = '{kg}shipTo' AND o_kind = 2
    GROUP BY o
    ORDER BY count(*) DESC, o LIMIT 10 OFFSET 1
)
