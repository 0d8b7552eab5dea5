WITH RECURSIVE above (employee, superior) AS (
    SELECT s, o FROM links WHERE p = '{kg}reportsTo'
    UNION
    SELECT employee, o FROM above JOIN links ON s = superior AND p = '{kg}reportsTo'
)
SELECT * FROM above
