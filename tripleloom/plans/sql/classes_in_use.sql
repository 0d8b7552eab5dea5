SELECT DISTINCT g.o AS class, label, label_lang
FROM graph g LEFT JOIN named n ON n.s = if(g.o_kind <> 3, g.o, NULL)
WHERE g.p = '{rdf}type'
