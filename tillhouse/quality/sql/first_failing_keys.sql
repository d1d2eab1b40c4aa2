SELECT rule_id,
       row_number() OVER (PARTITION BY rule_id ORDER BY natural_key NULLS FIRST)::INTEGER
           AS sample_no,
       natural_key
FROM {{rule_checks}}
WHERE NOT ok
QUALIFY sample_no <= 5
