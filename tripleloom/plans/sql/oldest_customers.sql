SELECT (row_number() OVER (ORDER BY min(on_day), s))::INTEGER AS position,
    s AS customer, min(on_day) AS birth_date
FROM typed JOIN valued USING (s)
WHERE class = '{kg}Customer' AND p = '{kg}birthDate' AND on_day IS NOT NULL
GROUP BY s
ORDER BY 1 LIMIT 5
