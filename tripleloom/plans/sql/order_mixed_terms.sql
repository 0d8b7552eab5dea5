WITH notes AS (
    SELECT *, if(isnan(number), NULL, number) AS amount, coalesce(instant, on_day) AS moment,
        CASE WHEN amount IS NOT NULL THEN 5 WHEN moment IS NOT NULL THEN 4 ELSE o_kind END AS tier
    FROM valued WHERE p = '{kg}note'
)
SELECT row_number() OVER (ORDER BY tier NULLS FIRST, amount, moment, o, o_dt, o_lang, s DESC)
        AS position,
    s, o, o_kind, o_dt, o_lang
FROM notes FULL JOIN (SELECT s FROM typed WHERE class = '{kg}Customer') USING (s)
