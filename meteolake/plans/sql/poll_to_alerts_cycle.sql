SELECT city_name, rule, value, updated_at FROM open_alerts(readings_after_cycle)
