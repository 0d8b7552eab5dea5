SELECT home.o AS city, count(*) AS solutions, count(mail.o) AS with_email,
    count(DISTINCT c.s) AS customers
FROM typed c
LEFT JOIN links home ON home.s = c.s AND home.p = '{kg}locatedIn'
LEFT JOIN graph mail ON mail.s = c.s AND mail.p = '{kg}email'
WHERE c.class = '{kg}Customer'
GROUP BY home.o
