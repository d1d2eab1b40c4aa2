SELECT customer_id,
       count(session_id) AS total_sessions,
       count(*) FILTER (purchase <> 0) AS online_purchases,
       count(*) FILTER (add_to_cart <> 0) AS cart_additions,
       count(*) FILTER (checkout <> 0) AS checkouts
FROM website_activity
WHERE customer_id IS NOT NULL
GROUP BY customer_id
