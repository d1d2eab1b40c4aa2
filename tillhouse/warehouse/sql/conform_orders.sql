SELECT coalesce(c.customer_key, -1) AS customer_key,
       p.surrogate_key AS product_key,
       strftime(order_date, '%Y%m%d')::INTEGER AS order_date_key,
       quantity,
       price AS total_amount
FROM raw_orders o
JOIN {{assign_surrogate_keys}} p
    ON p.dimension = 'product' AND p.is_latest AND p.natural_key = o.product_id
LEFT JOIN {{customer_keys}} c USING (customer_id)
WHERE order_date IS NOT NULL
