SELECT *,
       row_number() OVER (ORDER BY avg_hours DESC NULLS FIRST, issue_type NULLS FIRST)::INTEGER
           AS rank_no
FROM (
    SELECT issue_type,
           count(*) AS ticket_count,
           round(avg(resolution_hours)::DECIMAL(38, 10), 1)::DOUBLE AS avg_hours,
           round(avg(satisfaction_score)::DECIMAL(38, 10), 2)::DOUBLE AS avg_satisfaction
    FROM {{tickets_without_nan}}
    GROUP BY issue_type
)
