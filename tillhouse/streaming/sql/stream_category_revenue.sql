SELECT category,
       date_trunc('month', order_date)::DATE AS order_month,
       sum(price)::DECIMAL(28, 2) AS total_revenue,
       count(order_id) AS total_orders
FROM raw_orders JOIN raw_products USING (product_id)
GROUP BY category, order_month
