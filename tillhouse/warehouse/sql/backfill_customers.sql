SELECT row_number() OVER (
           ORDER BY backfilled, customer_id NULLS FIRST, name NULLS FIRST, city NULLS FIRST,
                    signup_date NULLS FIRST, segment NULLS FIRST
       ) AS customer_key,
       *
FROM (
    SELECT *, false AS backfilled FROM raw_customers
    UNION ALL
    SELECT *, true FROM archived_customers
    WHERE customer_id IN (SELECT customer_id FROM {{orphan_customer_ids}})
)
