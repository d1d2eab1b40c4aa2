WITH first_tickets AS (
    SELECT *,
           row_number() OVER (
               PARTITION BY customer_id
               ORDER BY ticket_id NULLS FIRST, issue_type NULLS FIRST, resolution_hours NULLS FIRST,
                        resolution_status NULLS FIRST, channel NULLS FIRST
           ) AS place
    FROM {{tickets_without_nan}}
    QUALIFY place <= 5
)
SELECT customer_id, name, city, segment,
       coalesce(place, 0)::INTEGER AS ticket_no,
       churn_risk_score, risk_level,
       total_orders, total_spent, ticket_count, avg_satisfaction, days_since_last_order,
       issue_type, resolution_hours, resolution_status, channel
FROM {{recency_scores}} LEFT JOIN first_tickets USING (customer_id)
