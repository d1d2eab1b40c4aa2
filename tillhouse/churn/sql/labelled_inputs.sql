SELECT customer_id, name, city, segment,
       CASE segment WHEN 'Premium' THEN 1 WHEN 'Basic' THEN 2 ELSE 0 END AS segment_code,
       ticket_count, avg_satisfaction, avg_resolution_hours, resolved_tickets, escalated_tickets,
       total_sessions, online_purchases, cart_additions, checkouts,
       (days_since_last_order >= 365)::INTEGER AS churned
FROM {{build_customer_features}}
