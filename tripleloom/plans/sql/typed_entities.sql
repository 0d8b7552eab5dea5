SELECT DISTINCT g.s AS entity, e.label AS entity_label, e.label_lang AS entity_lang,
    g.o AS class, c.label AS class_label, c.label_lang AS class_lang
FROM graph g
LEFT JOIN named e ON e.s = g.s
LEFT JOIN named c ON c.s = if(g.o_kind <> 3, g.o, NULL)
WHERE g.p = '{rdf}type'
