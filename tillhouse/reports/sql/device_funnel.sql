SELECT device_type,
       segment,
       count(*) AS sessions,
       count(*) FILTER (page_view <> 0) AS page_views,
       count(*) FILTER (add_to_cart <> 0) AS cart_additions,
       count(*) FILTER (checkout <> 0) AS checkouts,
       count(*) FILTER (purchase <> 0) AS purchases,
       count(*) FILTER (add_to_cart <> 0 AND coalesce(purchase, 0) = 0) AS abandoned_carts,
       count(*) FILTER (purchase <> 0) / count(*) AS conversion_rate
FROM (
    SELECT *,
           (SELECT max(segment) FROM raw_customers c WHERE c.customer_id = a.customer_id) AS segment
    FROM website_activity a
)
GROUP BY device_type, segment
