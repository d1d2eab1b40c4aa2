SELECT * EXCLUDE (table_name) FROM {{rule_results}} WHERE table_name = 'dim_campaign'
