WITH placed AS (
    SELECT buyer.o AS customer, t.s AS order_node, t.o AS total, t.number
    FROM links buyer JOIN valued t ON t.s = buyer.s AND t.p = '{kg}total'
    WHERE buyer.p = '{kg}orderedBy' AND NOT isnan(t.number)
)
SELECT c.s AS customer, c.o AS credit_limit, order_node, total
FROM valued c LEFT JOIN placed ON placed.customer = c.s AND placed.number > c.number
WHERE c.p = '{kg}creditLimit'
