WITH ordered AS (
    SELECT customer_id, count(order_id) AS orders, sum(price) AS spent, avg(price) AS mean_price,
           max(order_date) AS last_order_date
    FROM raw_orders
    GROUP BY customer_id
)
SELECT customer_id, name, city, segment,
       coalesce(orders, 0) AS total_orders,
       coalesce(spent, 0)::DECIMAL(28, 2) AS total_spent,
       coalesce(mean_price, 0)::DOUBLE AS avg_order_value,
       last_order_date,
       coalesce(DATE '2019-01-01' - last_order_date, 0)::INTEGER AS days_since_last_order,
       coalesce(t.ticket_count, 0) AS ticket_count,
       coalesce(t.avg_satisfaction, 0) AS avg_satisfaction,
       coalesce(t.avg_resolution_hours, 0) AS avg_resolution_hours,
       coalesce(t.resolved_tickets, 0) AS resolved_tickets,
       coalesce(t.escalated_tickets, 0) AS escalated_tickets,
       coalesce(a.total_sessions, 0) AS total_sessions,
       coalesce(a.online_purchases, 0) AS online_purchases,
       coalesce(a.cart_additions, 0) AS cart_additions,
       coalesce(a.checkouts, 0) AS checkouts
FROM (SELECT DISTINCT customer_id, name, city, segment FROM raw_customers)
LEFT JOIN ordered USING (customer_id)
LEFT JOIN {{ticket_features}} t USING (customer_id)
LEFT JOIN {{activity_features}} a USING (customer_id)
