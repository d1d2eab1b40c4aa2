WITH filled AS (
    SELECT 'raw_customers' AS table_name, count(*) AS total_rows, count(COLUMNS(*))
    FROM raw_customers
    UNION ALL BY NAME
    SELECT 'raw_products' AS table_name, count(*) AS total_rows, count(COLUMNS(*))
    FROM raw_products
    UNION ALL BY NAME
    SELECT 'raw_orders' AS table_name, count(*) AS total_rows, count(COLUMNS(*))
    FROM raw_orders
    UNION ALL BY NAME
    SELECT 'marketing_campaigns' AS table_name, count(*) AS total_rows, count(COLUMNS(*))
    FROM marketing_campaigns
    UNION ALL BY NAME
    SELECT 'website_activity' AS table_name, count(*) AS total_rows, count(COLUMNS(*))
    FROM website_activity
    UNION ALL BY NAME
    SELECT 'support_tickets' AS table_name, count(*) AS total_rows, count(COLUMNS(*))
    FROM {{tickets_without_nan}}
)
SELECT table_name, column_name, total_rows - present AS null_count, total_rows
FROM filled UNPIVOT (present FOR column_name IN (COLUMNS(* EXCLUDE (table_name, total_rows))))
WHERE present < total_rows
