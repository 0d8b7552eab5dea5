SELECT term_id, s, count(*) AS matches
FROM search_terms
JOIN graph ON o_kind <> 1 AND TRY(regexp_matches(o, '(?i)' || search_term))
GROUP BY term_id, s
