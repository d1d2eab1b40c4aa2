-- The loaded tables, less their keys, under the names that analysts' SQL uses.
CREATE SCHEMA warehouse;
CREATE VIEW warehouse.dim_customer AS SELECT * FROM raw_customers;
CREATE VIEW warehouse.dim_product AS SELECT * FROM raw_products;
CREATE VIEW warehouse.dim_campaign AS
    SELECT campaign_id, campaign_name, source, goal FROM marketing_campaigns;
CREATE VIEW warehouse.dim_date AS SELECT * EXCLUDE (added) FROM {{build_calendar}} WHERE NOT added;
CREATE VIEW warehouse.dim_device AS SELECT DISTINCT device_type FROM website_activity;
CREATE VIEW warehouse.dim_support_agent AS SELECT DISTINCT agent_id FROM support_tickets;
CREATE VIEW warehouse.fact_orders AS SELECT * FROM raw_orders;
CREATE VIEW warehouse.fact_marketing_perf AS
    SELECT * EXCLUDE (campaign_name, source, goal) FROM marketing_campaigns;
CREATE VIEW warehouse.fact_customer_activity AS
    SELECT * EXCLUDE (page_view, add_to_cart, checkout, purchase),
           coalesce(COLUMNS(['page_view', 'add_to_cart', 'checkout', 'purchase']) <> 0, false)
    FROM website_activity;
CREATE VIEW warehouse.fact_support_tickets AS SELECT * FROM {{tickets_without_nan}};
