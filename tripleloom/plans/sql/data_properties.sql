SELECT s AS property, label, label_lang
FROM typed LEFT JOIN named USING (s)
WHERE class = '{owl}DatatypeProperty'
