WITH events AS (
    SELECT customer_id, date_trunc('month', order_date)::DATE AS month
    FROM (
        SELECT customer_id, order_date FROM raw_orders
        UNION ALL SELECT customer_id, activity_timestamp::DATE FROM website_activity
        UNION ALL SELECT customer_id, created_at::DATE FROM support_tickets
    )
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
)
SELECT month_start,
       count(*) FILTER (month = month_start) AS event_rows,
       count(DISTINCT customer_id) FILTER (month = month_start) AS active_customers,
       count(DISTINCT customer_id) AS active_12_months
FROM (SELECT DISTINCT month AS month_start FROM events)
JOIN events ON month BETWEEN month_start - INTERVAL 11 MONTH AND month_start
GROUP BY month_start
