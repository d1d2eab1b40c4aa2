SELECT o.customer_id,
       min(c.customer_id) AS likely_id,
       count(DISTINCT c.customer_id) AS candidates,
       order_rows + session_rows + ticket_rows AS fact_rows
FROM {{orphan_customer_ids}} o
JOIN raw_customers c
    ON lower(trim(c.customer_id, ' ')) = nullif(lower(trim(o.customer_id, ' ')), '')
WHERE NOT in_archive
GROUP BY o.customer_id, fact_rows
