WITH versions AS (
    SELECT customer_id,
           is_current,
           count(*) AS row_count,
           list_sort(list(DISTINCT name)) AS names,
           list_sort(list(DISTINCT city)) AS cities,
           list_sort(list(DISTINCT signup_date)) AS signup_dates,
           list_sort(list(DISTINCT segment)) AS segments
    FROM (
        SELECT *, true AS is_current FROM raw_customers
        UNION ALL SELECT *, false FROM archived_customers
    )
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id, is_current
),
compared AS (
    SELECT customer_id,
           nullif(concat_ws(
               ',',
               CASE WHEN c.names <> a.names THEN 'name' END,
               CASE WHEN c.cities <> a.cities THEN 'city' END,
               CASE WHEN c.signup_dates <> a.signup_dates THEN 'signup_date' END,
               CASE WHEN c.segments <> a.segments THEN 'segment' END
           ), '') AS changed_columns,
           coalesce(c.row_count, 0) AS current_rows,
           coalesce(a.row_count, 0) AS archived_rows
    FROM (SELECT * FROM versions WHERE is_current) c
    FULL JOIN (SELECT * FROM versions WHERE NOT is_current) a USING (customer_id)
)
SELECT customer_id,
       CASE WHEN archived_rows = 0 THEN 'added'
            WHEN current_rows = 0 THEN 'removed'
            WHEN changed_columns IS NULL THEN 'same'
            ELSE 'changed' END AS status,
       changed_columns,
       current_rows,
       archived_rows
FROM compared
