SELECT risk_level,
       count(churn_risk_score) AS customers,
       row_number() OVER (ORDER BY count(churn_risk_score) DESC, risk_level)::INTEGER AS rank_no
FROM (VALUES ('High Risk'), ('Medium Risk'), ('Low Risk')) bands (risk_level)
LEFT JOIN {{recency_scores}} USING (risk_level)
GROUP BY risk_level
