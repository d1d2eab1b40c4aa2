SELECT customer_id, max(customer_key) AS customer_key, bool_or(backfilled) AS backfilled
FROM {{backfill_customers}}
GROUP BY customer_id
