WITH RECURSIVE arrived AS (
    SELECT s, p, o FROM triple_arrivals
    WHERE o_kind <> 3 AND s || p || o || o_dt || o_lang IS NOT NULL
),
steps AS (
    SELECT s, o FROM (FROM links UNION FROM arrived) WHERE p IN ('{kg}shipTo', '{kg}locatedIn')
),
pairs (source, target) AS (
    SELECT s, o FROM steps
    UNION
    SELECT source, o FROM pairs JOIN steps ON s = target
)
SELECT * FROM pairs
