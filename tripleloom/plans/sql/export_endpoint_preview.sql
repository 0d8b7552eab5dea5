SELECT endpoint,
    (row_number() OVER (PARTITION BY endpoint ORDER BY s, p, o, o_kind, o_dt, o_lang))::INTEGER
        AS position,
    s, p, o, o_kind, o_dt, o_lang
FROM remote
WHERE list_bool_and([
    regexp_full_match(iri, '[A-Za-z][A-Za-z0-9+.-]*:[^\x00-\x20<>"{}|^`\\]*')
    FOR iri IN [p, if(starts_with(s, '_:'), p, s), [p, o, o_dt][o_kind]]
])
QUALIFY "position" <= 100
