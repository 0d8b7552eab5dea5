WITH notes AS (SELECT *, if(o_dt = '{xsd}string', o, NULL) AS text FROM valued WHERE p = '{kg}note'),
pairs AS (
    SELECT x, y, coalesce(isnan(x.number) OR isnan(y.number), false) AS has_nan,
        coalesce(x.number < y.number, x.instant < y.instant, x.on_day < y.on_day,
            x.flag < y.flag, x.text < y.text) AS below,
        coalesce(x.number = y.number, x.instant = y.instant, x.on_day = y.on_day,
            x.flag = y.flag, x.text = y.text) AS level
    FROM notes x JOIN notes y USING (s)
),
compared AS (
    SELECT x.s AS s, x.o AS a, y.o AS b,
        CASE WHEN level IS NOT NULL THEN level AND NOT has_nan
             WHEN x.term = y.term THEN true
             WHEN x.o_kind <> 3 OR y.o_kind <> 3 THEN false END AS eq,
        if(level IS NULL, NULL, below AND NOT has_nan) AS lt,
        if(level IS NULL, NULL, (below OR level) AND NOT has_nan) AS le,
        if(level IS NULL, NULL, NOT (below OR level OR has_nan)) AS gt,
        if(level IS NULL, NULL, NOT (below OR has_nan)) AS ge,
        if(x.o_kind <> 3, false, x.number = 7) AS is_seven
    FROM pairs
)
SELECT s, a, b, eq, NOT eq AS ne, lt, le, gt, ge, lt OR ne AS lt_or_ne, le AND ne AS le_and_ne,
    eq OR is_seven AS in_list, NOT in_list AS not_in_list,
    CASE lt WHEN true THEN 'less' WHEN false THEN 'not less' ELSE 'error' END AS verdict
FROM compared
