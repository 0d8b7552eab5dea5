SELECT * FROM graph
UNION
SELECT * FROM (SELECT s, p, o, o_kind, o_dt, o_lang FROM triple_arrivals)
WHERE COLUMNS(*) IS NOT NULL
