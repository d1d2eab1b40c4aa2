WITH matched AS (
    SELECT coalesce(price, 0) AS price,
           order_date,
           (SELECT count(*) FROM raw_products p WHERE p.product_id = o.product_id) AS products,
           (SELECT count(*) FROM raw_customers c WHERE c.customer_id = o.customer_id) AS customers,
           (SELECT count(DISTINCT (name, city, segment)) FROM raw_customers c
            WHERE c.customer_id = o.customer_id) AS identities
    FROM raw_orders o
),
counted AS (
    SELECT price,
           unnest(['final_fact', 'category_report', 'city_report', 'headline']) AS measure,
           unnest([(order_date IS NOT NULL AND products > 0)::INT, products, customers, identities])
               AS times
    FROM matched
)
SELECT measure,
       coalesce(sum(price), 0)::DECIMAL(28, 2) AS raw_revenue,
       coalesce(sum(price) FILTER (times = 0), 0)::DECIMAL(28, 2) AS lost_revenue,
       coalesce(sum(price * (times - 1)) FILTER (times > 1), 0)::DECIMAL(28, 2) AS extra_revenue,
       coalesce(sum(price * times), 0)::DECIMAL(28, 2) AS reported_revenue
FROM (VALUES ('final_fact'), ('category_report'), ('city_report'), ('headline')) names (measure)
LEFT JOIN counted USING (measure)
GROUP BY measure
