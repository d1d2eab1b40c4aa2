SELECT coalesce(c.customer_key, -1) AS customer_key,
       a.surrogate_key AS agent_key,
       strftime(created_at, '%Y%m%d')::INTEGER AS date_key,
       round_even(resolution_hours * 10, 0) / 10 AS resolution_hours,
       round_even(satisfaction_score * 10, 0) / 10 AS satisfaction_score
FROM {{tickets_without_nan}} t
JOIN {{assign_surrogate_keys}} a
    ON a.dimension = 'agent' AND a.natural_key IS NOT DISTINCT FROM t.agent_id
LEFT JOIN {{customer_keys}} c USING (customer_id)
WHERE created_at IS NOT NULL
