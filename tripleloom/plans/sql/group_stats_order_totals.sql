WITH solutions AS (
    SELECT buyer.o AS customer, t.o, if(isnan(number), NULL, number) AS amount,
        coalesce(instant, on_day) AS moment,
        CASE WHEN amount IS NOT NULL THEN 5 WHEN moment IS NOT NULL THEN 4 ELSE o_kind END AS tier,
        row_number() OVER (PARTITION BY buyer.o, term) = 1 AS is_first,
        bool_and(coalesce(isfinite(number), false)) OVER (PARTITION BY buyer.o) AS summable
    FROM links buyer JOIN valued t ON t.s = buyer.s AND t.p = '{kg}total'
    WHERE buyer.p = '{kg}orderedBy'
)
SELECT customer, count(*) AS totals, count(*) FILTER (is_first) AS distinct_totals,
    sum(amount) FILTER (summable) AS total_sum,
    avg(amount) FILTER (summable) AS total_avg,
    sum(amount) FILTER (summable AND is_first) AS distinct_sum,
    avg(amount) FILTER (summable AND is_first) AS distinct_avg,
    first(o ORDER BY tier, amount, moment, o) AS min_total,
    last(o ORDER BY tier, amount, moment, o) AS max_total
FROM solutions GROUP BY customer
