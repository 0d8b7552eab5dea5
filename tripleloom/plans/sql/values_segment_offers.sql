SELECT a.s AS customer, a.o AS segment, b.o AS channel, offer
FROM graph a
JOIN graph b ON b.s = a.s AND b.p = '{kg}channel'
JOIN (VALUES ('retail', 'web', 'A'), ('trade', NULL, 'B'), (NULL, 'shop', 'C'), ('closed', NULL, 'D'))
    AS v (segment, channel, offer)
    ON (v.segment IS NULL OR a.o = v.segment AND a.o_dt = '{xsd}string')
    AND (v.channel IS NULL OR b.o = v.channel AND b.o_dt = '{xsd}string')
WHERE a.p = '{kg}segment'
