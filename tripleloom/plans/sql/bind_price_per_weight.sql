SELECT a.s AS product, a.o AS price, b.o AS weight,
    CASE WHEN isfinite(a.number / b.number) THEN a.number / b.number END AS unit_price
FROM valued a
LEFT JOIN (SELECT s, o, nullif(number, 0) AS number FROM valued WHERE p = '{kg}weight') b USING (s)
WHERE a.p = '{kg}price'
