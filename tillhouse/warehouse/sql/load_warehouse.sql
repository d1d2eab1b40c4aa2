SELECT 'dim_customer' AS table_name, count(*) AS row_count FROM raw_customers
UNION ALL SELECT 'dim_product', count(*) FROM raw_products
UNION ALL SELECT 'dim_campaign', count(*) FROM marketing_campaigns
UNION ALL SELECT 'dim_date', coalesce(max(order_date) - min(order_date) + 1, 0) FROM raw_orders
UNION ALL SELECT 'dim_device', count(*) FROM (SELECT DISTINCT device_type FROM website_activity)
UNION ALL SELECT 'dim_support_agent', count(*) FROM (SELECT DISTINCT agent_id FROM support_tickets)
UNION ALL SELECT 'fact_orders', count(*) FROM raw_orders
UNION ALL SELECT 'fact_marketing_perf', count(*) FROM marketing_campaigns
UNION ALL SELECT 'fact_customer_activity', count(*) FROM website_activity
UNION ALL SELECT 'fact_support_tickets', count(*) FROM support_tickets
