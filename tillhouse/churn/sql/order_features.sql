SELECT customer_id, name, city, segment,
       total_orders, total_spent, avg_order_value, last_order_date, days_since_last_order
FROM {{build_customer_features}}
