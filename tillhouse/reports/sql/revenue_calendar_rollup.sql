WITH days AS (
    SELECT full_date, unnest(['month', 'quarter', 'year']) AS grain
    FROM {{build_calendar}}
    WHERE NOT added
),
periods AS (
    SELECT grain,
           date_trunc(grain, full_date)::DATE AS period_start,
           coalesce(sum(price), 0)::DECIMAL(28, 2) AS total_revenue,
           count(order_id) AS total_orders,
           count(DISTINCT customer_id) AS buyers
    FROM days LEFT JOIN raw_orders ON order_date = full_date
    GROUP BY grain, period_start
)
SELECT this.*, earlier.total_revenue AS prior_year_revenue
FROM periods this
LEFT JOIN periods earlier
    ON earlier.grain = this.grain AND earlier.period_start = this.period_start - INTERVAL 1 YEAR
