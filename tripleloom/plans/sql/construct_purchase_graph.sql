WITH lines AS (
    SELECT buyer, item FROM graph buyer JOIN graph item USING (s)
    WHERE buyer.p = '{kg}orderedBy' AND item.p = '{kg}contains'
),
filled (a, p, b) AS (
    SELECT buyer, '{kg}bought', item FROM lines
    UNION ALL
    SELECT item, '{kg}boughtBy', buyer FROM lines
    UNION ALL
    SELECT buyer, '{kg}interestedIn', category
    FROM lines JOIN graph category ON category.s = item.o
    WHERE category.p = '{kg}category' AND item.o_kind <> 3
)
SELECT DISTINCT a.o AS s, p, b.o AS o, b.o_kind AS o_kind, b.o_dt AS o_dt, b.o_lang AS o_lang
FROM filled WHERE a.o_kind <> 3
