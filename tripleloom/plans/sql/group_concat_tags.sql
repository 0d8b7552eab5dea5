SELECT s, string_agg(o, ' ' ORDER BY o) AS tags,
    string_agg(DISTINCT o, ' ' ORDER BY o) AS distinct_tags, min(o) AS sample_tag
FROM graph WHERE p = '{kg}tag'
GROUP BY s
