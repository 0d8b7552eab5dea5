SELECT NULL::VARCHAR AS endpoint, count(*) AS triple_count FROM graph
UNION ALL
SELECT endpoint, count(*) FROM remote GROUP BY endpoint
