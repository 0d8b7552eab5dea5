SELECT concat_ws(' ',
    if(starts_with(s, '_:'), s, '<' || s || '>'),
    '<' || p || '>',
    CASE o_kind WHEN 1 THEN o WHEN 2 THEN '<' || o || '>' ELSE
        '"' || replace(replace(replace(replace(o, '\', '\\'), '"', '\"'), chr(10), '\n'), chr(13), '\r')
        || '"' || CASE o_dt WHEN '{xsd}string' THEN '' WHEN '{rdf}langString' THEN '@' || o_lang
                  ELSE '^^<' || o_dt || '>' END
    END,
    '.') AS line
FROM graph
WHERE list_bool_and([
    regexp_full_match(iri, '[A-Za-z][A-Za-z0-9+.-]*:[^\x00-\x20<>"{}|^`\\]*')
    FOR iri IN [p, if(starts_with(s, '_:'), p, s), [p, o, o_dt][o_kind]]
])
