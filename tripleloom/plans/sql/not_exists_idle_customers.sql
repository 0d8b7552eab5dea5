SELECT s AS customer FROM typed
WHERE class = '{kg}Customer' AND s NOT IN (
    SELECT buyer.o
    FROM links buyer JOIN valued d ON d.s = buyer.s AND d.p = '{kg}orderDate'
    WHERE buyer.p = '{kg}orderedBy' AND d.instant >= '2024-06-01'
)
