WITH lines AS (
    SELECT * EXCLUDE (ticket_no, issue_type, resolution_hours, resolution_status, channel),
           string_agg(
               format(
                   '  - {} via {} ({:.0f} hours, {})',
                   issue_type, coalesce(channel, 'None'), coalesce(resolution_hours, 0),
                   coalesce(resolution_status, 'None')
               ),
               chr(10) ORDER BY ticket_no
           ) FILTER (issue_type <> '') AS ticket_lines
    FROM {{customer_profiles}}
    GROUP BY ALL
)
SELECT customer_id, name, city, segment,
       concat_ws(
           chr(10),
           '',
           'CUSTOMER PROFILE:',
           '  Name: ' || coalesce(name, 'None'),
           '  City: ' || coalesce(city, 'None'),
           '  Segment: ' || coalesce(segment, 'None'),
           format('  Churn risk score: {:.1f} / 100', churn_risk_score),
           '  Risk level: ' || risk_level,
           '',
           'ORDER HISTORY:',
           '  Total orders: ' || total_orders,
           format(
               '  Total spent: ${}{:,}.{}',
               CASE WHEN total_spent < 0 THEN '-' ELSE '' END,
               trunc(abs(total_spent))::BIGINT,
               right(total_spent::VARCHAR, 2)
           ),
           format('  Days since last order: {} days', days_since_last_order),
           '',
           'SUPPORT HISTORY:',
           '  Number of tickets: ' || ticket_count,
           format('  Avg satisfaction: {:.1f} / 5.0', avg_satisfaction),
           '  Tickets:',
           coalesce(ticket_lines, '  - No support tickets on record'),
           ''
       ) AS briefing
FROM lines
