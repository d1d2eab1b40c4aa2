WITH members AS (
    SELECT customer_id,
           date_trunc('month', min(try_cast(signup_date AS DATE)))::DATE AS cohort_month
    FROM raw_customers
    WHERE customer_id IS NOT NULL
      AND regexp_full_match(signup_date, '\d{4}-\d{2}-\d{2}') AND signup_date >= '0001'
    GROUP BY customer_id
)
SELECT cohort_month,
       date_diff('month', cohort_month, order_date)::INTEGER AS months_since_signup,
       cohort_size,
       count(DISTINCT customer_id) AS active_customers,
       count(DISTINCT customer_id) / cohort_size AS retention
FROM (SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size FROM members)
JOIN raw_orders USING (customer_id)
WHERE order_date >= cohort_month
GROUP BY cohort_month, months_since_signup, cohort_size
