WITH music AS (SELECT * FROM remote WHERE endpoint = 'http://music.example/sparql')
SELECT DISTINCT credit.s AS song, credit.o AS artist, title.o AS label, title.o_lang AS label_lang
FROM music credit
LEFT JOIN music title ON title.s = credit.s AND title.p = '{rdfs}label'
WHERE credit.p = '{rem}performer' AND credit.o_kind <> 3
    AND credit.o IN (SELECT s FROM music WHERE p = '{rdfs}label' AND o = 'Brindosk Zulthe')
    AND credit.s IN (SELECT s FROM music WHERE p = '{rdf}type' AND o = '{rem}Song' AND o_kind = 2)
