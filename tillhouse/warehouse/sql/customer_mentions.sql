SELECT 'orders' AS fact, customer_id FROM raw_orders
UNION ALL SELECT 'activity', customer_id FROM website_activity
UNION ALL SELECT 'tickets', customer_id FROM support_tickets
