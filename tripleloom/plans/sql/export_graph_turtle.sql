SELECT * FROM graph
WHERE list_bool_and([
    regexp_full_match(iri, '[A-Za-z][A-Za-z0-9+.-]*:[^\x00-\x20<>"{}|^`\\]*')
    FOR iri IN [p, if(starts_with(s, '_:'), p, s), [p, o, o_dt][o_kind]]
])
