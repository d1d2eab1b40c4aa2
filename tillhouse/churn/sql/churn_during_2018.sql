-- Those who had ordered before 2018, as they stood then, and whether they stayed away all year.
SELECT *,
       (SELECT count(ticket_id) FROM support_tickets t
        WHERE t.customer_id = c.customer_id AND year(created_at) < 2018) AS ticket_count,
       (SELECT count(session_id) FROM website_activity a
        WHERE a.customer_id = c.customer_id AND year(activity_timestamp) < 2018) AS total_sessions,
       (NOT EXISTS (SELECT 1 FROM raw_orders o
                    WHERE o.customer_id = c.customer_id AND year(order_date) = 2018))::INTEGER
           AS churned_next_year
FROM (SELECT DISTINCT customer_id, name, city, segment FROM raw_customers) c
WHERE customer_id IN (SELECT customer_id FROM raw_orders WHERE year(order_date) < 2018)
