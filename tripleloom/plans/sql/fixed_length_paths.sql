WITH routes (path, source, target) AS (
    SELECT 'sequence', a.s, b.o FROM links a JOIN links b ON b.s = a.o
    WHERE a.p = '{kg}orderedBy' AND b.p = '{kg}locatedIn'
    UNION ALL
    SELECT 'inverse', a.o, b.o FROM links a JOIN links b ON b.s = a.s
    WHERE a.p = '{kg}orderedBy' AND b.p = '{kg}shipTo'
    UNION ALL
    SELECT 'alternative', a.s, b.o FROM links a JOIN links b ON b.s = a.o
    WHERE a.p IN ('{kg}knows', '{kg}reportsTo') AND b.p = '{kg}memberOf'
    UNION ALL
    SELECT 'negated', s, o FROM links WHERE p NOT IN ('{rdf}type', '{kg}lists', '{kg}contains')
)
SELECT path, source, target, count(*) AS routes FROM routes GROUP BY ALL
