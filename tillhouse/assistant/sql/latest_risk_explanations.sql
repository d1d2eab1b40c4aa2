SELECT customer_id,
       count(*) AS requests,
       count(*) FILTER (outcome <> 'ok') AS failed_requests,
       max(received_at) FILTER (outcome = 'ok') AS explained_at,
       last(content ORDER BY received_at, reply_id) FILTER (outcome = 'ok') AS explanation
FROM (SELECT DISTINCT * FROM service_replies)
JOIN {{parse_service_replies}} USING (reply_id)
WHERE customer_id IS NOT NULL
GROUP BY customer_id
