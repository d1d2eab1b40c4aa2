WITH customers AS (SELECT DISTINCT customer_id, name, city, segment FROM {{backfill_customers}})
SELECT 'load' AS stage, 1 AS start_no, sum(row_count)::BIGINT AS row_count FROM {{load_warehouse}}
UNION ALL SELECT 'conform', 1, sum(rows_after)::BIGINT FROM {{conform_warehouse}}
UNION ALL
SELECT 'validate', 2, 52 + 3 * (EXISTS (SELECT 1 FROM customers))::INTEGER
    + (EXISTS (SELECT 1 FROM raw_products))::INTEGER
    + (EXISTS (SELECT 1 FROM marketing_campaigns))::INTEGER
    + (EXISTS (SELECT 1 FROM support_tickets))::INTEGER
UNION ALL SELECT 'features', 2, count(*) FROM customers
UNION ALL SELECT 'train', 2, count(*) * 4 // 5 FROM customers
UNION ALL SELECT 'score', 2, count(*) FROM customers
