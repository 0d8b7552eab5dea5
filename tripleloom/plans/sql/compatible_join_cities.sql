SELECT buyer.s AS order_node, buyer.o AS customer, coalesce(sent.o, home.o) AS city
FROM links buyer
JOIN typed c ON c.s = buyer.o AND c.class = '{kg}Customer'
LEFT JOIN valued sent ON sent.s = buyer.s AND sent.p = '{kg}shipTo'
LEFT JOIN valued home ON home.s = buyer.o AND home.p = '{kg}locatedIn'
WHERE buyer.p = '{kg}orderedBy' AND (sent.o IS NULL OR home.o IS NULL OR sent.term = home.term)
