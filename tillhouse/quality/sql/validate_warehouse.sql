SELECT *,
       CASE WHEN rules_failed = 0 THEN 'CLEAN' WHEN rules_failed <= 2 THEN 'WARN' ELSE 'FAIL' END
           AS status,
       CASE WHEN rules_failed = 0 THEN 'ALL CLEAR' WHEN rules_failed <= 2 THEN 'WARNINGS'
            ELSE 'CRITICAL' END AS marker,
       CASE WHEN sum(rules_failed) OVER () = 0 THEN 'ALL CLEAR' ELSE 'ISSUES FOUND' END AS overall
FROM (
    SELECT table_name,
           count(*) AS rules_total,
           count(*) FILTER (passed) AS rules_passed,
           count(*) FILTER (NOT passed) AS rules_failed
    FROM {{rule_results}}
    GROUP BY table_name
)
