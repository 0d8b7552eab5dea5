SELECT buyer.o AS customer, buyer.s AS order_node, t.o AS total,
    count(DISTINCT buyer.s) OVER (PARTITION BY buyer.o) AS orders
FROM links buyer JOIN valued t ON t.s = buyer.s AND t.p = '{kg}total'
WHERE buyer.p = '{kg}orderedBy' AND isfinite(t.number)
QUALIFY t.number = max(t.number) OVER (PARTITION BY buyer.o)
