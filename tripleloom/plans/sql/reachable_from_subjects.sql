WITH RECURSIVE steps AS (
    SELECT DISTINCT s, o FROM links WHERE p IN ('{kg}knows', '{kg}reportsTo')
),
reached (subject, node) AS (
    SELECT subject, subject FROM asked_subjects WHERE subject IS NOT NULL
    UNION
    SELECT subject, o FROM reached JOIN steps ON s = node
)
SELECT subject, node, subject = node OR s IS NOT NULL AS within_one
FROM reached LEFT JOIN steps ON s = subject AND o = node
