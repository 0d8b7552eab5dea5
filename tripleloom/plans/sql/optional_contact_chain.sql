WITH contacts AS (
    SELECT s, o AS contact FROM graph
    WHERE p = '{kg}email'
        OR p = '{kg}phone' AND s NOT IN (SELECT s FROM graph WHERE p = '{kg}email')
),
streets AS (
    SELECT a.s, b.o AS street FROM links a JOIN graph b ON b.s = a.o
    WHERE a.p = '{kg}address' AND b.p = '{kg}street'
)
SELECT s AS customer, contact, street
FROM typed LEFT JOIN contacts USING (s) LEFT JOIN streets USING (s)
WHERE class = '{kg}Customer'
