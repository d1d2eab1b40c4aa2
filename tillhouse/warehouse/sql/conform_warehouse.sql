WITH counts AS (
    SELECT 'fact_orders_final' AS table_name,
           (SELECT count(*) FROM raw_orders) AS rows_before,
           count(*) AS rows_after,
           count(*) FILTER (customer_key = -1) AS unknown_customer_rows
    FROM {{conform_orders}}
    UNION ALL
    SELECT 'fact_customer_activity_final', (SELECT count(*) FROM website_activity),
           count(*), count(*) FILTER (customer_key = -1)
    FROM {{conform_activity}}
    UNION ALL
    SELECT 'fact_support_tickets_final', (SELECT count(*) FROM support_tickets),
           count(*), count(*) FILTER (customer_key = -1)
    FROM {{conform_tickets}}
)
SELECT table_name,
       rows_before,
       rows_after,
       rows_before - rows_after AS rows_dropped,
       unknown_customer_rows,
       rows_before = rows_after AS complete,
       bool_and(rows_before = rows_after) OVER () AS all_complete
FROM counts
