SELECT s AS product FROM typed
WHERE class = '{kg}Product' AND s IN (
    SELECT item.o FROM links item JOIN links sent USING (s)
    WHERE item.p = '{kg}contains' AND sent.p = '{kg}shipTo' AND sent.o = '{kg}city_capital'
)
