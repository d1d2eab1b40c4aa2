SELECT * REPLACE (
    CASE WHEN NOT isnan(resolution_hours) THEN resolution_hours END AS resolution_hours,
    CASE WHEN NOT isnan(satisfaction_score) THEN satisfaction_score END AS satisfaction_score
)
FROM support_tickets
