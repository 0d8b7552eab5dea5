WITH knows AS (SELECT s, o FROM links WHERE p = '{kg}knows')
SELECT x.s AS a, y.s AS b, z.s AS c
FROM knows x JOIN knows y ON y.s = x.o JOIN knows z ON z.s = y.o AND z.o = x.s
