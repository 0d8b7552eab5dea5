SELECT s AS employee, o AS division, label, label_lang
FROM links LEFT JOIN named USING (s)
WHERE p = '{kg}memberOf'
    AND s IN (SELECT s FROM typed WHERE class = '{kg}Employee')
    AND o IN (SELECT s FROM typed JOIN named USING (s) WHERE class = '{kg}Division' AND label = 'Sales')
