SELECT city,
       sum(price)::DECIMAL(28, 2) AS total_revenue,
       count(DISTINCT customer_id) AS customers,
       row_number() OVER (ORDER BY sum(price) DESC NULLS FIRST, city NULLS FIRST)::INTEGER
           AS rank_no
FROM raw_orders JOIN raw_customers USING (customer_id)
GROUP BY city
QUALIFY rank_no <= 15
