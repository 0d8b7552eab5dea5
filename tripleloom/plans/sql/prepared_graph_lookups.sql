WITH merged AS (
    SELECT * FROM graph
    UNION
    SELECT * FROM (SELECT s, p, o, o_kind, o_dt, o_lang FROM triple_arrivals)
    WHERE COLUMNS(*) IS NOT NULL
)
SELECT 'search' AS question, search_term AS asked, merged.*
FROM search_terms JOIN merged ON o_kind <> 1 AND TRY(regexp_matches(o, '(?i)' || search_term))
UNION
SELECT 'outgoing', subject, merged.* FROM asked_subjects JOIN merged ON s = subject
UNION
SELECT 'incoming', subject, merged.* FROM asked_subjects JOIN merged ON o = subject AND o_kind <> 3
