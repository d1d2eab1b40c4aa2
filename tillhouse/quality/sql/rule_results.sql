WITH sizes AS (
    SELECT (SELECT count(*) FROM raw_customers) AS customers,
           (SELECT count(*) FROM raw_products) AS products,
           (SELECT count(*) FROM marketing_campaigns) AS campaigns,
           (SELECT count(*) FROM support_tickets) AS tickets
),
suites (table_name, prefix, names) AS (
    VALUES
    ('dim_customer', 'C', [
        'customer_id is not null', 'customer_id is unique', 'name is not null', 'city is not null',
        'signup_date is valid', 'segment is known']),
    ('dim_product', 'P', [
        'product_id is not null', 'product_id is unique', 'product_name is not null',
        'category is known', 'brand is not null', 'price_min > 0', 'price_max > price_min',
        'supplier is not null']),
    ('dim_campaign', 'D', [
        'campaign_id is not null', 'campaign_id is unique', 'source is known', 'goal is known',
        'campaign_name is not null']),
    ('fact_orders', 'O', [
        'order_id is not null', 'order_id is unique', 'customer_id is not null',
        'customer_id exists in dim_customer', 'product_id exists in dim_product', 'price > 0',
        'quantity > 0', 'order_date is valid', 'no duplicate rows']),
    ('fact_marketing_perf', 'M', [
        'campaign_id is not null', 'campaign_id is unique', 'campaign_id exists in dim_campaign',
        'impressions > 0', 'clicks <= impressions', 'conversions <= clicks', 'spend > 0',
        'revenue >= 0']),
    ('fact_customer_activity', 'S', [
        'session_id is not null', 'session_id is unique', 'customer_id is not null',
        'customer_id exists in dim_customer', 'activity_timestamp is valid',
        'session_duration_sec > 0', 'device_type is known', 'page_view is true for all',
        'purchase implies checkout', 'checkout implies add_to_cart']),
    ('fact_support_tickets', 'T', [
        'ticket_id is not null', 'ticket_id is unique', 'customer_id is not null',
        'customer_id exists in dim_customer', 'issue_type is known', 'created_at is valid',
        'resolution_hours > 0', 'satisfaction_score between 1 and 5', 'agent_id is not null',
        'agent_id exists in dim_support_agent', 'channel is known', 'resolution_status is known'])
),
rules AS (
    SELECT table_name,
           prefix || generate_subscripts(names, 1) AS rule_id,
           unnest(names) AS rule_name
    FROM suites
),
counts AS (
    SELECT table_name, rule_id, rule_name, count(ok) AS total, count(ok) FILTER (ok) AS passing
    FROM rules LEFT JOIN {{rule_checks}} USING (rule_id)
    WHERE CASE WHEN rule_id IN ('O4', 'S4', 'T4') THEN (SELECT customers FROM sizes)
               WHEN rule_id = 'O5' THEN (SELECT products FROM sizes)
               WHEN rule_id = 'M3' THEN (SELECT campaigns FROM sizes)
               WHEN rule_id = 'T10' THEN (SELECT tickets FROM sizes)
               ELSE 1 END > 0
    GROUP BY table_name, rule_id, rule_name
)
SELECT table_name,
       rule_id,
       rule_name,
       total > 0 AND passing = total AS passed,
       total - passing AS failed_count,
       total AS total_count,
       coalesce(round_even(passing * 10000 / nullif(total, 0), 0) / 100, 0) AS pass_rate
FROM counts
