WITH notes AS (SELECT * FROM valued WHERE p = '{kg}note')
SELECT s, o, o_kind, o_dt, o_lang,
    o IS NOT NULL AS is_bound, o_kind = 2 AS is_iri, o_kind = 1 AS is_blank, o_kind = 3 AS is_literal,
    if(o IS NULL, NULL, number IS NOT NULL) AS is_numeric,
    o = '7' AND o_dt = '{xsd}integer' AS is_seven,
    if(o_kind = 3, o_dt, NULL) AS datatype,
    if(o_kind = 3, o_lang, NULL) AS lang,
    lang = 'en' OR lang LIKE 'en-%' AS is_english
FROM notes FULL JOIN (SELECT s FROM typed WHERE class = '{kg}Customer') USING (s)
