WITH taken AS (
    SELECT s AS subject,
        row_number() OVER (PARTITION BY s ORDER BY p, o, o_kind, o_dt, o_lang) AS place,
        [replace(replace(replace(replace(x, '\', '\\'), '"', '\"'), chr(10), '\n'), chr(13), '\r')
         FOR x IN [s, o, p]] AS cells
    FROM graph
    QUALIFY place <= 50
)
SELECT subject, count(place)::INTEGER AS edges,
    concat_ws(chr(10),
        'digraph G {',
        string_agg('"' || cells[1] || '" -> "' || cells[2] || '" [label="' || cells[3] || '"];',
            chr(10) ORDER BY place),
        '}') AS dot
FROM (SELECT DISTINCT subject FROM asked_subjects WHERE subject IS NOT NULL)
LEFT JOIN taken USING (subject)
GROUP BY subject
