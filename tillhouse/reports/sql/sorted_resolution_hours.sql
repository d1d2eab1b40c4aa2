SELECT issue_type,
       channel,
       list(resolution_hours ORDER BY resolution_hours) FILTER (resolution_hours IS NOT NULL)
           AS hours
FROM {{tickets_without_nan}}
GROUP BY issue_type, channel
