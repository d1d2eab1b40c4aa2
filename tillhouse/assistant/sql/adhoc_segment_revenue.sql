SELECT category, sum(price)::DECIMAL(28, 2) AS total_revenue, count(order_id) AS total_orders
FROM raw_orders JOIN raw_products USING (product_id)
WHERE customer_id IN (SELECT customer_id FROM raw_customers WHERE segment = 'Premium')
GROUP BY category
