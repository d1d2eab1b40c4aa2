WITH facts AS (
    SELECT 'orders' AS fact, order_date AS d FROM raw_orders
    UNION ALL SELECT 'activity', activity_timestamp::DATE FROM website_activity
    UNION ALL SELECT 'tickets', created_at::DATE FROM support_tickets
    UNION ALL SELECT 'marketing', start_date FROM marketing_campaigns
)
SELECT names.fact,
       count(f.fact) AS total_rows,
       count(f.fact) FILTER (d IS NULL) AS undated_rows,
       count(d) FILTER (c.added IS NOT FALSE) AS rows_outside_first,
       count(d) FILTER (c.added IS NULL) AS rows_outside_widened,
       count(DISTINCT d) FILTER (c.added IS NULL) AS days_outside_widened
FROM (VALUES ('orders'), ('activity'), ('tickets'), ('marketing')) names (fact)
LEFT JOIN facts f ON f.fact = names.fact
LEFT JOIN {{build_calendar}} c ON c.full_date = f.d
GROUP BY names.fact
