SELECT category,
       sum(price)::DECIMAL(28, 2) AS total_revenue,
       count(order_id) AS total_orders,
       row_number() OVER (ORDER BY sum(price) DESC NULLS FIRST, category NULLS FIRST)::INTEGER
           AS rank_no
FROM raw_orders JOIN raw_products USING (product_id)
GROUP BY category
