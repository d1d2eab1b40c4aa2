SELECT activity_timestamp::DATE AS activity_date,
       device_type,
       count(*) AS sessions,
       count(*) FILTER (page_view <> 0) AS page_views,
       count(*) FILTER (add_to_cart <> 0) AS cart_additions,
       count(*) FILTER (checkout <> 0) AS checkouts,
       count(*) FILTER (purchase <> 0) AS purchases
FROM (SELECT DISTINCT * FROM website_activity)
WHERE activity_timestamp IS NOT NULL
GROUP BY activity_date, device_type
