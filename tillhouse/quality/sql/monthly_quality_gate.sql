WITH checks AS (
    SELECT date_trunc('month', order_date)::DATE AS order_month,
           unnest(['known_customer', 'known_product', 'positive_price', 'positive_quantity'])
               AS rule_name,
           unnest([92, 99, 99, 99]) AS threshold,
           unnest([
               customer_id IN (SELECT customer_id FROM raw_customers),
               product_id IN (SELECT product_id FROM raw_products),
               price > 0,
               quantity > 0
           ]) AS ok
    FROM raw_orders
)
SELECT order_month,
       rule_name,
       threshold::DOUBLE AS threshold_pct,
       count(*) AS total_count,
       count(*) FILTER (ok IS NOT TRUE) AS failed_count,
       round_even(count(*) FILTER (ok) * 10000 / count(*), 0) / 100 AS pass_rate,
       count(*) FILTER (ok) * 100 >= threshold * count(*) AS passed
FROM checks
GROUP BY order_month, rule_name, threshold
