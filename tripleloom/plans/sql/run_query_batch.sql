WITH music AS (SELECT * FROM remote WHERE endpoint = 'http://music.example/sparql' AND o_kind <> 3)
SELECT 'debtors' AS query, t.s AS node, contact.o AS value, false AS failed
FROM typed t
JOIN valued b ON b.s = t.s AND b.p = '{kg}balance' AND b.number < 0
LEFT JOIN graph contact ON contact.s = t.s AND contact.p IN ('{kg}email', '{kg}phone')
WHERE t.class = '{kg}Customer'
UNION
SELECT 'artists', artist.s, count(credit.s)::VARCHAR, false
FROM music artist LEFT JOIN music credit ON credit.o = artist.s AND credit.p = '{rem}performer'
WHERE artist.p = '{rdf}type' AND artist.o = '{rem}Artist'
GROUP BY artist.s
UNION
SELECT 'unreviewed', o, count(*)::VARCHAR, false FROM graph
WHERE p = '{kg}contains' AND o_kind = 2 AND o NOT IN (
    SELECT o FROM remote
    WHERE endpoint = 'http://reviews.example/sparql' AND p = '{rem}about' AND o_kind = 2
)
GROUP BY o HAVING count(*) > 3
UNION
SELECT 'broken', NULL, NULL, true
