SELECT * EXCLUDE (text),
    regexp_matches(text, 'quél[^\n\r]o') AS exact_case,
    regexp_matches(text, '(?i)QUÉL[^\n\r]O') AS any_case,
    regexp_matches(text, '(?s)[aeiou].[BDST]') AS dot_all,
    contains(chr(10) || text, chr(10) || 'Qu') AS multi_line,
    contains(text, 'quélmo') AS spaced
FROM (SELECT *, if(o_kind = 1, NULL, o) AS text FROM graph)
WHERE p IN ('{kg}description', '{kg}note')
