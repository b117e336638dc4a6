SELECT city_name, rule_order, rule, value,
    CASE rule
        WHEN 'temperature' THEN printf('High temperature (%.1f°C). Risk of vehicle overheating.', value)
        WHEN 'wind_speed' THEN 'High wind speed (' || value || ' m/s). Caution for large vehicles.'
        WHEN 'visibility' THEN printf('Low visibility (%.1f km). Reduced driving safety.', value / 1000)
        ELSE printf('High humidity (%d%%). Risk of road fog.', humidity)
    END AS message
FROM open_alerts(readings)
