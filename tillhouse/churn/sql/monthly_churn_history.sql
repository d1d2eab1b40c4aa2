WITH months AS (
    SELECT unnest(generate_series(DATE '2016-01-01', DATE '2019-01-01', INTERVAL 1 MONTH))::DATE
        AS as_of
),
standing AS (
    SELECT as_of,
           customer_id,
           as_of - max(order_date) >= 365 AS is_churned,
           coalesce(earlier - max(order_date) FILTER (order_date < earlier) >= 365, false)
               AS was_churned
    FROM (SELECT as_of, (as_of - INTERVAL 1 MONTH)::DATE AS earlier FROM months)
    JOIN raw_orders ON order_date < as_of
    WHERE customer_id IN (SELECT customer_id FROM raw_customers)
    GROUP BY as_of, earlier, customer_id
)
SELECT as_of,
       count(customer_id) AS buyers,
       count(*) FILTER (is_churned) AS churned,
       count(*) FILTER (is_churned AND NOT was_churned) AS newly_churned,
       count(*) FILTER (was_churned AND NOT is_churned) AS won_back
FROM months LEFT JOIN standing USING (as_of)
GROUP BY as_of
