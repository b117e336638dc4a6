SELECT reading_id, rule, city_name, value, reading_time FROM rule_checks(readings) WHERE breached AND rule <> 'humidity'
