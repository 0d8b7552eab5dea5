WITH RECURSIVE stated AS (
    SELECT s, o FROM (SELECT * FROM graph UNION SELECT * EXCLUDE (endpoint) FROM remote)
    WHERE p = '{owl}sameAs' AND o_kind = 2 AND NOT starts_with(s, '_:')
),
edges AS (SELECT s, o FROM stated UNION SELECT o, s FROM stated),
-- Only a node without a lesser neighbour can be the least of its group.
reached(origin, node) AS (
    SELECT s, s FROM edges GROUP BY s HAVING s <= min(o)
    UNION
    SELECT origin, o FROM reached JOIN edges ON s = node AND o > origin
),
members AS (SELECT node, min(origin) AS canonical FROM reached GROUP BY node)
SELECT *, count(*) OVER (PARTITION BY canonical) AS group_size FROM members
