SELECT row_number() OVER (
           ORDER BY churn_risk_score DESC, customer_id NULLS FIRST, name NULLS FIRST,
                    city NULLS FIRST, segment NULLS FIRST
       ) AS rank_no,
       *
FROM {{recency_scores}}
