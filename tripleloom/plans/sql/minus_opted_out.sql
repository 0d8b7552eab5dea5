WITH contacts AS (
    SELECT t.s, t.class, a.term AS email, b.term AS phone
    FROM typed t
    LEFT JOIN valued a ON a.s = t.s AND a.p = '{kg}email'
    LEFT JOIN valued b ON b.s = t.s AND b.p = '{kg}phone'
)
SELECT s AS customer, email[1] AS email, phone[1] AS phone
FROM contacts c
WHERE class = '{kg}Customer' AND NOT EXISTS (
    FROM contacts x
    WHERE x.class = '{kg}OptOut' AND (x.email = c.email OR x.phone = c.phone)
        AND coalesce(x.email = c.email, true) AND coalesce(x.phone = c.phone, true)
)
