WITH RECURSIVE parts (subject, s) AS (
    SELECT subject, subject FROM asked_subjects WHERE subject IS NOT NULL
    UNION
    SELECT subject, o FROM parts JOIN graph USING (s) WHERE o_kind = 1
)
SELECT subject, s, p, o, o_kind, o_dt, o_lang FROM parts JOIN graph USING (s)
