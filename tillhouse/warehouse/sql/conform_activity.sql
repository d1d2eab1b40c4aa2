SELECT coalesce(c.customer_key, -1) AS customer_key,
       d.surrogate_key AS device_key,
       strftime(activity_timestamp, '%Y%m%d')::INTEGER AS date_key,
       NULL::BIGINT AS activity_type_key,
       session_id,
       session_duration_sec,
       coalesce(page_view, 0) <> 0 AS page_view,
       coalesce(add_to_cart, 0) <> 0 AS add_to_cart,
       coalesce(checkout, 0) <> 0 AS checkout,
       coalesce(purchase, 0) <> 0 AS purchase
FROM website_activity a
JOIN {{assign_surrogate_keys}} d
    ON d.dimension = 'device' AND d.natural_key IS NOT DISTINCT FROM a.device_type
LEFT JOIN {{customer_keys}} c USING (customer_id)
WHERE activity_timestamp IS NOT NULL
