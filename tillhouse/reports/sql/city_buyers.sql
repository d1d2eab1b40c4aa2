SELECT city,
       count(DISTINCT customer_id)
           FILTER (customer_id IN (SELECT customer_id FROM raw_orders)) AS buyers,
       count(DISTINCT customer_id)
           FILTER (customer_id IN (SELECT customer_id FROM website_activity)) AS visitors
FROM raw_customers
GROUP BY city
