WITH pairs AS (
    SELECT s, a.o AS balance, b.o AS credit_limit, a.number AS x, b.number AS y
    FROM valued a JOIN valued b USING (s)
    WHERE a.p = '{kg}balance' AND b.p = '{kg}creditLimit'
),
computed AS (
    SELECT *, [if(isfinite(v), v, NULL) FOR v IN [
        x + y, x - y, x * y, x / nullif(y, 0), -x, abs(x), ceil(x), floor(x),
        if(x - floor(x) >= 0.5, ceil(x), floor(x))
    ]] AS r
    FROM pairs
)
SELECT s, balance, credit_limit, r[1] AS added, r[2] AS subtracted, r[3] AS multiplied,
    r[4] AS divided, r[5] AS negated, r[6] AS magnitude, r[7] AS rounded_up, r[8] AS rounded_down,
    r[9] AS rounded
FROM computed
