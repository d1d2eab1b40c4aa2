WITH latest_keys AS (SELECT * FROM {{assign_surrogate_keys}} WHERE is_latest)
SELECT order_id,
       coalesce(c.surrogate_key, -1) AS customer_key,
       p.surrogate_key AS product_key,
       strftime(order_date, '%Y%m%d')::INTEGER AS order_date_key,
       quantity,
       price AS total_amount,
       CASE WHEN p.surrogate_key IS NULL THEN 'unknown_product'
            WHEN order_date IS NULL THEN 'no_date'
            ELSE 'loaded' END AS outcome
FROM raw_orders
LEFT JOIN latest_keys c ON c.dimension = 'customer' AND c.natural_key = customer_id
LEFT JOIN latest_keys p ON p.dimension = 'product' AND p.natural_key = product_id
