SELECT 'any_triple' AS question, EXISTS (FROM graph) AS answer
UNION ALL SELECT 'uses_fax', EXISTS (FROM graph WHERE p = '{kg}faxNumber')
UNION ALL SELECT 'employee_is_customer', EXISTS (
    FROM typed a JOIN typed b USING (s) WHERE a.class = '{kg}Employee' AND b.class = '{kg}Customer')
UNION ALL SELECT 'order_without_buyer', EXISTS (
    FROM typed WHERE class = '{kg}Order' AND s NOT IN (SELECT s FROM graph WHERE p = '{kg}orderedBy'))
UNION ALL SELECT 'catalog_is_linked', EXISTS (FROM links WHERE o = '{kg}catalog')
