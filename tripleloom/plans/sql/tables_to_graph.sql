WITH nations AS (SELECT '{kg}nation_' || n_nationkey AS s, * FROM nation),
customers AS (SELECT '{kg}customer_' || c_custkey AS s, * FROM customer),
placed AS (SELECT '{kg}order_' || o_orderkey AS s, * FROM orders),
edges (s, p, o) AS (
    SELECT s, '{rdf}type', '{kg}Nation' FROM nations
    UNION ALL SELECT s, '{rdf}type', '{kg}Customer' FROM customers
    UNION ALL SELECT s, '{rdf}type', '{kg}Order' FROM placed
    UNION ALL SELECT s, '{kg}locatedIn', '{kg}nation_' || c_nationkey FROM customers
    UNION ALL SELECT s, '{kg}orderedBy', '{kg}customer_' || o_custkey FROM placed
    UNION ALL SELECT '{kg}order_' || l_orderkey, '{kg}contains', '{kg}part_' || l_partkey FROM lineitem
),
amounts (s, p, amount) AS (
    SELECT s, '{kg}balance', c_acctbal FROM customers
    UNION ALL SELECT s, '{kg}total', o_totalprice FROM placed
),
literals (s, p, o, o_dt) AS (
    SELECT s, '{rdfs}label', n_name, '{xsd}string' FROM nations
    UNION ALL SELECT s, '{rdfs}label', c_name, '{xsd}string' FROM customers
    UNION ALL SELECT s, '{kg}segment', c_mktsegment, '{xsd}string' FROM customers
    UNION ALL SELECT s, '{kg}orderDate', strftime(o_orderdate, '%Y-%m-%dT%H:%M:%S'), '{xsd}dateTime'
        FROM placed
    UNION ALL SELECT s, p, TRY_CAST(amount::VARCHAR AS DECIMAL(38, 20))::DECIMAL(38, 2)::VARCHAR,
        '{xsd}decimal' FROM amounts WHERE abs(amount) < 1e16
)
SELECT s, p, o, 2::TINYINT AS o_kind, '' AS o_dt, '' AS o_lang FROM edges WHERE s || o IS NOT NULL
UNION
SELECT s, p, o, 3::TINYINT, o_dt, '' FROM literals WHERE s || o IS NOT NULL
