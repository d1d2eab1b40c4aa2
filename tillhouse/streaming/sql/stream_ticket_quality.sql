SELECT * EXCLUDE (rule_name) FROM {{validate_tickets}}
