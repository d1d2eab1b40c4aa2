WITH RECURSIVE people AS (
    SELECT DISTINCT customer_id,
           nullif(lower(trim(name, ' ')), '') AS name,
           nullif(lower(trim(city, ' ')), '') AS city,
           nullif(lower(trim(signup_date, ' ')), '') AS signup_date
    FROM (SELECT * FROM raw_customers UNION ALL SELECT * FROM archived_customers)
    WHERE customer_id IS NOT NULL
),
links AS (
    SELECT a.customer_id AS one, b.customer_id AS other
    FROM people a JOIN people b USING (name, city, signup_date)
),
reach (customer_id, reached) AS (
    SELECT customer_id, customer_id FROM people
    UNION
    SELECT customer_id, other FROM reach JOIN links ON one = reached
)
SELECT customer_id, min(reached) AS master_id, count(DISTINCT reached) AS group_size
FROM reach
GROUP BY customer_id
