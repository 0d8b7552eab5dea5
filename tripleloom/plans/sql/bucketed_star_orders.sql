SELECT t.s AS order_node, a.o AS buyer, b.o AS order_date, c.o AS total, d.o AS item, e.o AS city
FROM typed t
JOIN graph a ON a.s = t.s AND a.p = '{kg}orderedBy'
JOIN graph b ON b.s = t.s AND b.p = '{kg}orderDate'
JOIN graph c ON c.s = t.s AND c.p = '{kg}total'
JOIN graph d ON d.s = t.s AND d.p = '{kg}contains'
LEFT JOIN graph e ON e.s = t.s AND e.p = '{kg}shipTo'
WHERE t.class = '{kg}Order'
