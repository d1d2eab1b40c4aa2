WITH members AS (
    SELECT 'customer' AS dimension, customer_id AS natural_key FROM raw_customers
    UNION ALL SELECT 'product', product_id FROM raw_products
    UNION ALL SELECT DISTINCT 'device', device_type FROM website_activity
    UNION ALL SELECT DISTINCT 'agent', agent_id FROM support_tickets
),
keyed AS (
    SELECT dimension,
           row_number() OVER (PARTITION BY dimension ORDER BY natural_key NULLS FIRST)
               AS surrogate_key,
           natural_key
    FROM members
)
SELECT *, surrogate_key = max(surrogate_key) OVER (PARTITION BY dimension, natural_key) AS is_latest
FROM keyed
