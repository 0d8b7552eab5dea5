SELECT s, o AS email, NULL::VARCHAR AS phone FROM graph WHERE p = '{kg}email'
UNION ALL
SELECT s, NULL, o FROM graph WHERE p = '{kg}phone'
UNION ALL
SELECT s, o, NULL FROM graph JOIN typed USING (s) WHERE p = '{kg}email' AND class = '{kg}OptOut'
