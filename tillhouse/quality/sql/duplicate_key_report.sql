WITH keys (table_name, natural_key, row_count, distinct_rows) AS (
    SELECT 'raw_customers', customer_id, count(*), count(DISTINCT t)
    FROM raw_customers t GROUP BY customer_id
    UNION ALL
    SELECT 'raw_products', product_id, count(*), count(DISTINCT t)
    FROM raw_products t GROUP BY product_id
    UNION ALL
    SELECT 'raw_orders', order_id, count(*), count(DISTINCT t)
    FROM raw_orders t GROUP BY order_id
    UNION ALL
    SELECT 'marketing_campaigns', campaign_id, count(*), count(DISTINCT t)
    FROM marketing_campaigns t GROUP BY campaign_id
    UNION ALL
    SELECT 'website_activity', session_id, count(*), count(DISTINCT t)
    FROM website_activity t GROUP BY session_id
    UNION ALL
    SELECT 'support_tickets', ticket_id, count(*), count(DISTINCT t)
    FROM support_tickets t GROUP BY ticket_id
)
SELECT *, distinct_rows > 1 AS conflicting
FROM keys
WHERE natural_key IS NOT NULL AND row_count > 1
