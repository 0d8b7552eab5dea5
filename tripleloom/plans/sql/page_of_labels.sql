SELECT row_number() OVER (ORDER BY o, o_lang, s) AS position, s, o AS label, o_lang AS label_lang
FROM graph WHERE p = '{rdfs}label'
ORDER BY 1 LIMIT 100 OFFSET 200
