SELECT issue_type,
       resolution_status,
       count(*) AS tickets,
       count(*) FILTER (wait <= 365) AS followed,
       avg(wait) FILTER (wait <= 365) AS avg_days_to_order
FROM (
    SELECT t.issue_type, t.resolution_status, o.order_date - t.day AS wait
    FROM (SELECT *, created_at::DATE AS day FROM support_tickets) t
    ASOF LEFT JOIN raw_orders o ON o.customer_id = t.customer_id AND o.order_date > t.day
    WHERE t.customer_id IS NOT NULL AND t.day IS NOT NULL
)
GROUP BY issue_type, resolution_status
