SELECT agent_id,
       count(*) AS tickets,
       count(*) FILTER (resolution_status = 'Resolved') AS resolved_tickets,
       count(*) FILTER (resolution_status = 'Escalated') AS escalated_tickets,
       count(DISTINCT customer_id) AS customers,
       median(resolution_hours) AS median_hours,
       avg(satisfaction_score) AS avg_satisfaction
FROM {{tickets_without_nan}}
GROUP BY agent_id
