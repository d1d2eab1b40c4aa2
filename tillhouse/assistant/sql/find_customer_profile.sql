SELECT * FROM {{customer_profiles}} WHERE lower(name) = lower('émbrel TOLVASKÉ')
