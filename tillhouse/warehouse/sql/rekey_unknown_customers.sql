SELECT customer_id,
       customer_key,
       count(*) AS orders_rekeyed,
       coalesce(sum(price), 0)::DECIMAL(28, 2) AS amount_rekeyed
FROM raw_orders
JOIN {{customer_keys}} c USING (customer_id)
WHERE backfilled AND order_date IS NOT NULL AND product_id IN (SELECT product_id FROM raw_products)
GROUP BY customer_id, customer_key
