-- One row per rule and checked row; `ok` is true when the row obeys the rule.
WITH customer_ids AS (SELECT DISTINCT customer_id AS known_customer, 1 AS found FROM raw_customers),
product_ids AS (SELECT DISTINCT product_id AS known_product, 1 AS found FROM raw_products),
checked AS (
    SELECT 'C' AS prefix, customer_id AS natural_key, [
        customer_id IS NOT NULL,
        count(*) OVER (PARTITION BY customer_id) = 1,
        name IS NOT NULL,
        city IS NOT NULL,
        strftime(try_cast(signup_date AS DATE), '%Y-%m-%d') = signup_date
            AND signup_date BETWEEN '0001' AND '9999-12-31' AND length(signup_date) = 10,
        segment IN ('Standard', 'Basic', 'Premium', 'Enterprise', 'Trial')
    ] AS outcomes
    FROM raw_customers
    UNION ALL
    SELECT 'P', product_id, [
        product_id IS NOT NULL,
        count(*) OVER (PARTITION BY product_id) = 1,
        product_name IS NOT NULL,
        category IN ('Electronics', 'Home & Garden', 'Clothing', 'Books', 'Sports', 'Beauty'),
        brand IS NOT NULL,
        price_min > 0,
        price_max > price_min,
        supplier IS NOT NULL
    ]
    FROM raw_products
    UNION ALL
    SELECT 'D', campaign_id, [
        campaign_id IS NOT NULL,
        count(*) OVER (PARTITION BY campaign_id) = 1,
        source IN ('Facebook', 'Google Ads', 'Email', 'Instagram', 'LinkedIn', 'YouTube', 'SMS',
                   'TikTok', 'Affiliate', 'Display'),
        goal IN ('Brand Awareness', 'Product Launch', 'Retargeting', 'Lead Generation',
                 'Seasonal Sale'),
        campaign_name IS NOT NULL
    ]
    FROM marketing_campaigns
    UNION ALL
    SELECT 'O', order_id, [
        order_id IS NOT NULL,
        count(*) OVER (PARTITION BY order_id) = 1,
        customer_id IS NOT NULL,
        c.found IS NOT NULL,
        p.found IS NOT NULL,
        price > 0,
        quantity > 0,
        order_date IS NOT NULL,
        count(*) OVER (
            PARTITION BY order_id, customer_id, product_id, order_date, quantity, price
        ) = 1
    ]
    FROM raw_orders
    LEFT JOIN customer_ids c ON known_customer IS NOT DISTINCT FROM customer_id
    LEFT JOIN product_ids p ON known_product IS NOT DISTINCT FROM product_id
    UNION ALL
    SELECT 'M', campaign_id, [
        campaign_id IS NOT NULL,
        count(*) OVER (PARTITION BY campaign_id) = 1,
        true,
        impressions > 0,
        clicks <= impressions,
        conversions <= clicks,
        spend > 0,
        revenue >= 0
    ]
    FROM marketing_campaigns
    UNION ALL
    SELECT 'S', session_id, [
        session_id IS NOT NULL,
        count(*) OVER (PARTITION BY session_id) = 1,
        customer_id IS NOT NULL,
        c.found IS NOT NULL,
        activity_timestamp IS NOT NULL,
        session_duration_sec > 0,
        device_type IN ('Mobile', 'Desktop', 'Tablet'),
        page_view <> 0,
        coalesce(purchase, 0) = 0 OR checkout <> 0,
        coalesce(checkout, 0) = 0 OR add_to_cart <> 0
    ]
    FROM website_activity
    LEFT JOIN customer_ids c ON known_customer IS NOT DISTINCT FROM customer_id
    UNION ALL
    SELECT 'T', ticket_id, [
        ticket_id IS NOT NULL,
        count(*) OVER (PARTITION BY ticket_id) = 1,
        customer_id IS NOT NULL,
        c.found IS NOT NULL,
        issue_type IN ('Delayed Delivery', 'Order Cancellation', 'Product Defect', 'Account Access',
                       'Payment Issue'),
        created_at IS NOT NULL,
        resolution_hours > 0,
        satisfaction_score BETWEEN 1 AND 5,
        agent_id IS NOT NULL,
        true,
        channel IN ('Phone', 'Email', 'Chat', 'Social Media'),
        resolution_status IN ('Resolved', 'Escalated', 'Pending', 'Refunded', 'Closed')
    ]
    FROM {{tickets_without_nan}}
    LEFT JOIN customer_ids c ON known_customer IS NOT DISTINCT FROM customer_id
)
SELECT prefix || generate_subscripts(outcomes, 1) AS rule_id,
       natural_key,
       unnest(outcomes) IS TRUE AS ok
FROM checked
