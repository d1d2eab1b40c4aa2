SELECT *,
       least(greatest(days_since_last_order, 0), 1000) / 10 AS churn_risk_score,
       CASE WHEN churn_risk_score >= 75 THEN 'High Risk'
            WHEN churn_risk_score >= 50 THEN 'Medium Risk'
            ELSE 'Low Risk' END AS risk_level
FROM {{build_customer_features}}
