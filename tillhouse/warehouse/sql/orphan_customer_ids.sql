SELECT customer_id,
       count(*) FILTER (fact = 'orders') AS order_rows,
       count(*) FILTER (fact = 'activity') AS session_rows,
       count(*) FILTER (fact = 'tickets') AS ticket_rows,
       EXISTS (SELECT 1 FROM archived_customers a WHERE a.customer_id = m.customer_id) AS in_archive
FROM {{customer_mentions}} m
WHERE customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM raw_customers c WHERE c.customer_id = m.customer_id)
GROUP BY customer_id
