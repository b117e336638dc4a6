SELECT city_name, rule_order, rule, value, reading_time FROM open_alerts(readings)
