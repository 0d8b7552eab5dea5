SELECT 'by_subject' AS pattern, * FROM graph WHERE s = '{kg}product_staple'
UNION ALL SELECT 'by_type', * FROM graph WHERE p = '{rdf}type' AND o = '{kg}Customer' AND o_kind = 2
UNION ALL SELECT 'by_object', * FROM graph WHERE o = '{kg}city_capital' AND o_kind = 2
UNION ALL SELECT 'by_literal', * FROM graph WHERE o = '7' AND o_dt = '{xsd}integer'
UNION ALL SELECT 'self_link', * FROM graph WHERE o = s AND o_kind <> 3
