SELECT rank_no::INTEGER AS rank_no,
       name, city, segment, churn_risk_score, risk_level,
       ticket_count, avg_satisfaction, avg_resolution_hours, days_since_last_order
FROM {{risk_order}}
WHERE rank_no <= 10
