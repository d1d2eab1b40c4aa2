SELECT customer_id,
       count(ticket_id) AS ticket_count,
       coalesce(avg(satisfaction_score), 3) AS avg_satisfaction,
       coalesce(avg(resolution_hours), 0) AS avg_resolution_hours,
       count(*) FILTER (resolution_status = 'Resolved') AS resolved_tickets,
       count(*) FILTER (resolution_status = 'Escalated') AS escalated_tickets
FROM {{tickets_without_nan}}
WHERE customer_id IS NOT NULL
GROUP BY customer_id
