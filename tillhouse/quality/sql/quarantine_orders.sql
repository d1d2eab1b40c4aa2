SELECT *,
       concat_ws(
           ',',
           CASE WHEN order_id IS NULL THEN 'O1' END,
           CASE WHEN count(*) OVER (PARTITION BY order_id) > 1 THEN 'O2' END,
           CASE WHEN customer_id IS NULL THEN 'O3' END,
           CASE WHEN EXISTS (SELECT 1 FROM raw_customers) AND NOT EXISTS (
               SELECT 1 FROM raw_customers c WHERE c.customer_id IS NOT DISTINCT FROM o.customer_id
           ) THEN 'O4' END,
           CASE WHEN EXISTS (SELECT 1 FROM raw_products) AND NOT EXISTS (
               SELECT 1 FROM raw_products p WHERE p.product_id IS NOT DISTINCT FROM o.product_id
           ) THEN 'O5' END,
           CASE WHEN (price > 0) IS NOT TRUE THEN 'O6' END,
           CASE WHEN (quantity > 0) IS NOT TRUE THEN 'O7' END,
           CASE WHEN order_date IS NULL THEN 'O8' END,
           CASE WHEN count(*) OVER (
               PARTITION BY order_id, customer_id, product_id, order_date, quantity, price
           ) > 1 THEN 'O9' END
       ) AS failed_rules
FROM raw_orders o
QUALIFY failed_rules <> ''
