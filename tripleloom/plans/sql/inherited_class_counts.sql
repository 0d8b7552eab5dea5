WITH RECURSIVE belongs (s, class) AS (
    SELECT s, class FROM typed
    UNION
    SELECT b.s, up.o FROM belongs b JOIN links up ON up.s = b.class AND up.p = '{rdfs}subClassOf'
)
SELECT b.class, count(t.s) AS direct_instances, count(*) AS instances
FROM belongs b LEFT JOIN typed t ON t.s = b.s AND t.class = b.class
GROUP BY b.class
