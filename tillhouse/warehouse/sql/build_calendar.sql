WITH span AS (SELECT min(order_date) AS first_day, max(order_date) AS last_day FROM raw_orders),
days AS (
    SELECT unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS d, false AS added
    FROM span
    UNION ALL
    SELECT unnest(generate_series(DATE '2015-01-01', DATE '2019-12-31', INTERVAL 1 DAY))::DATE, true
)
SELECT strftime(d, '%Y%m%d')::INTEGER AS date_key,
       d AS full_date,
       day(d)::INTEGER AS day,
       month(d)::INTEGER AS month,
       monthname(d) AS month_name,
       quarter(d)::INTEGER AS quarter,
       year(d)::INTEGER AS year,
       bool_and(added) AS added
FROM days
GROUP BY d
