SELECT DISTINCT s, label, label_lang
FROM graph LEFT JOIN named USING (s)
WHERE o_kind <> 1 AND regexp_matches(o, '(?i)quél[^\n\r]o|city_[0-9]*7$')
