WITH mentions AS (
    SELECT unnest([fact, 'all']) AS fact,
           [customer_id] AS id,
           NOT EXISTS (
               SELECT 1 FROM raw_customers c WHERE c.customer_id IS NOT DISTINCT FROM m.customer_id
           ) AS missing
    FROM {{customer_mentions}} m
)
SELECT fact,
       count(DISTINCT id) AS distinct_ids,
       count(DISTINCT id) FILTER (missing) AS missing_ids,
       count(id) FILTER (missing) AS missing_rows
FROM (VALUES ('orders'), ('activity'), ('tickets'), ('all')) names (fact)
LEFT JOIN mentions USING (fact)
GROUP BY fact
