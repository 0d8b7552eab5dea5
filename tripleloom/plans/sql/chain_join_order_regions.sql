WITH located AS (SELECT s, o FROM links WHERE p = '{kg}locatedIn')
SELECT buyer.o AS customer, b.o AS region, c.o AS country
FROM links buyer
JOIN located a ON a.s = buyer.o
JOIN located b ON b.s = a.o
JOIN located c ON c.s = b.o
WHERE buyer.p = '{kg}orderedBy'
