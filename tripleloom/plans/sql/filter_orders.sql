SELECT t.s AS order_node, t.o AS total, d.o AS order_date
FROM valued t LEFT JOIN valued d ON d.s = t.s AND d.p = '{kg}orderDate'
WHERE t.p = '{kg}total' AND (t.number > 500 OR isnan(t.number) OR d.instant >= '2024-07-01')
