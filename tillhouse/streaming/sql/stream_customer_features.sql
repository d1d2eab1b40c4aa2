SELECT customer_id,
       count(order_id) AS total_orders,
       coalesce(sum(price), 0)::DECIMAL(28, 2) AS total_spent,
       max(order_date) AS last_order_date,
       count(ticket_id) AS ticket_count,
       coalesce(avg(satisfaction_score), CASE WHEN bool_or(is_ticket) THEN 3 ELSE 0 END)
           AS avg_satisfaction,
       count(*) FILTER (resolution_status = 'Escalated') AS escalated_tickets,
       count(session_id) AS total_sessions,
       count(*) FILTER (purchase <> 0) AS online_purchases
FROM (
    SELECT * FROM raw_orders
    UNION ALL BY NAME SELECT *, true AS is_ticket FROM {{tickets_without_nan}}
    UNION ALL BY NAME SELECT * FROM website_activity
)
WHERE customer_id IS NOT NULL
GROUP BY customer_id
