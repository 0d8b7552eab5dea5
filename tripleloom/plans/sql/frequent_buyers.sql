WITH bought AS (
    SELECT buyer.o AS s, count(DISTINCT item.o) AS products
    FROM valued placed
    JOIN links buyer ON buyer.s = placed.s AND buyer.p = '{kg}orderedBy'
    JOIN links item ON item.s = placed.s AND item.p = '{kg}contains'
    WHERE placed.p = '{kg}orderDate' AND date_trunc('month', placed.instant) = '2024-06-01'
    GROUP BY buyer.o
)
SELECT s AS customer, label, label_lang, products
FROM bought LEFT JOIN named USING (s)
WHERE products > 3
