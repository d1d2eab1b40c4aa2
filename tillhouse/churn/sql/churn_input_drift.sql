WITH days(side, day) AS (VALUES ('base', DATE '2017-01-01'), ('current', DATE '2018-01-01')),
names(feature) AS (
    VALUES ('segment_code'), ('ticket_count'), ('avg_satisfaction'), ('avg_resolution_hours'),
           ('resolved_tickets'), ('escalated_tickets'), ('total_sessions'), ('online_purchases'),
           ('cart_additions'), ('checkouts')
),
buyers AS (SELECT DISTINCT side, customer_id FROM raw_orders JOIN days ON order_date < day),
support AS (
    SELECT side, customer_id,
           count(ticket_id) AS ticket_count,
           coalesce(avg(satisfaction_score), 3) AS avg_satisfaction,
           avg(resolution_hours) AS avg_resolution_hours,
           count(*) FILTER (resolution_status = 'Resolved') AS resolved_tickets,
           count(*) FILTER (resolution_status = 'Escalated') AS escalated_tickets
    FROM {{tickets_without_nan}} JOIN days ON created_at < day
    GROUP BY side, customer_id
),
web AS (
    SELECT side, customer_id,
           count(session_id) AS total_sessions,
           count(*) FILTER (purchase <> 0) AS online_purchases,
           count(*) FILTER (add_to_cart <> 0) AS cart_additions,
           count(*) FILTER (checkout <> 0) AS checkouts
    FROM website_activity JOIN days ON activity_timestamp < day
    GROUP BY side, customer_id
),
snapshots AS (
    SELECT * EXCLUDE (customer_id, name, city, segment),
           CASE segment WHEN 'Premium' THEN 1 WHEN 'Basic' THEN 2 ELSE 0 END AS segment_code
    FROM (SELECT DISTINCT customer_id, name, city, segment FROM raw_customers)
    JOIN buyers USING (customer_id)
    LEFT JOIN support USING (side, customer_id)
    LEFT JOIN web USING (side, customer_id)
),
observed AS (
    SELECT side, feature, round(round(value, 10), 6) AS value
    FROM (
        UNPIVOT (SELECT side, coalesce(COLUMNS(* EXCLUDE (side)), 0)::DOUBLE FROM snapshots)
        ON COLUMNS(* EXCLUDE (side)) INTO NAME feature VALUE value
    )
),
summary AS (
    SELECT feature,
           count(*) FILTER (side = 'base') AS base_rows,
           count(*) FILTER (side = 'current') AS current_rows,
           avg(value) FILTER (side = 'base') AS base_mean,
           avg(value) FILTER (side = 'current') AS current_mean,
           list(value ORDER BY value) FILTER (side = 'base') AS ascending
    FROM names LEFT JOIN observed USING (feature)
    GROUP BY feature
),
cuts AS (
    SELECT DISTINCT feature, ascending[(k * base_rows + 9) // 10] AS point
    FROM summary, range(1, 10) tenths(k)
),
binned AS (
    SELECT *, (SELECT count(*) FROM cuts WHERE cuts.feature = o.feature AND point < value) AS bin
    FROM observed o
),
shares AS (
    SELECT feature,
           greatest(count(*) FILTER (side = 'base') / base_rows, 0.0001) AS b,
           greatest(count(*) FILTER (side = 'current') / current_rows, 0.0001) AS c
    FROM binned JOIN summary USING (feature)
    WHERE base_rows > 0 AND current_rows > 0
    GROUP BY feature, bin, base_rows, current_rows
)
SELECT * EXCLUDE (ascending)
FROM summary
LEFT JOIN (SELECT feature, sum((c - b) * ln(c / b)) AS psi FROM shares GROUP BY feature)
USING (feature)
