SELECT 'dangling_link' AS finding, * FROM graph
WHERE o_kind <> 3 AND p <> '{rdf}type' AND o <> '{rdf}nil' AND o NOT IN (SELECT s FROM graph)
UNION ALL
SELECT 'ill_formed_value', s, p, o, o_kind, o_dt, o_lang FROM valued
WHERE o_dt IN ('{xsd}integer', '{xsd}decimal', '{xsd}float', '{xsd}double',
               '{xsd}boolean', '{xsd}date', '{xsd}dateTime')
  AND number IS NULL AND flag IS NULL AND on_day IS NULL AND instant IS NULL
UNION ALL
SELECT 'literal_for_node', * FROM graph
WHERE o_kind = 3 AND p IN (SELECT s FROM typed WHERE class = '{owl}ObjectProperty')
UNION ALL
SELECT 'node_for_literal', * FROM graph
WHERE o_kind <> 3 AND p IN (SELECT s FROM typed WHERE class = '{owl}DatatypeProperty')
UNION ALL
SELECT 'unwritable', * FROM graph
WHERE NOT list_bool_and([
    regexp_full_match(iri, '[A-Za-z][A-Za-z0-9+.-]*:[^\x00-\x20<>"{}|^`\\]*')
    FOR iri IN [p, if(starts_with(s, '_:'), p, s), [p, o, o_dt][o_kind]]
])
