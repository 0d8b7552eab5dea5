SELECT *, false AS is_new FROM graph
UNION ALL
SELECT *, true FROM (
    SELECT * FROM (SELECT s, p, o, o_kind, o_dt, o_lang FROM triple_arrivals)
    WHERE COLUMNS(*) IS NOT NULL
    EXCEPT
    SELECT * FROM graph
)
