SELECT DISTINCT p AS property, label, label_lang
FROM graph g LEFT JOIN named n ON n.s = g.p
