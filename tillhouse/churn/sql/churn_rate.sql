SELECT grouping(segment) = 1 AS is_total,
       segment,
       count(*) FILTER (days_since_last_order >= 365) AS churned,
       count(*) FILTER (days_since_last_order < 365) AS active,
       100 * count(*) FILTER (days_since_last_order >= 365) / nullif(count(*), 0) AS churn_pct
FROM {{build_customer_features}}
GROUP BY ROLLUP (segment)
