SELECT count(*) AS total_customers,
       count(*) FILTER (risk_level = 'High Risk') AS high_risk,
       count(*) FILTER (churn_risk_score >= 50) AS at_least_50,
       avg(churn_risk_score) AS avg_score,
       max(churn_risk_score) AS max_score,
       min(churn_risk_score) AS min_score,
       coalesce(sum(total_spent), 0)::DECIMAL(38, 2) AS total_revenue
FROM {{recency_scores}}
