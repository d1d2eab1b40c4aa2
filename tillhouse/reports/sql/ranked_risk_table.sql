SELECT rank_no,
       row_number() OVER (PARTITION BY risk_level ORDER BY rank_no) AS level_rank_no,
       name, city, segment, churn_risk_score, risk_level,
       total_orders, total_spent, ticket_count, avg_satisfaction, days_since_last_order
FROM {{risk_order}}
