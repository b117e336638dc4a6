SELECT city_name, CASE WHEN temperature > 35 OR wind_speed > 10 THEN 'red' ELSE 'green' END AS status, country,
    printf('%.1f°C', temperature) AS temperature_label, printf('%.1f°C', feels_like) AS feels_like_label,
    array_to_string([upper(run[1]) || lower(run[2:]) FOR run IN regexp_extract_all(condition_desc, '\pL+|\PL')], '')
        AS condition_label,
    humidity, wind_speed, printf('%.1f km', visibility / 1000) AS visibility_label, cloud_coverage,
    strftime(reading_time, '%Y-%m-%d %H:%M UTC') AS updated_label
FROM current_values(readings)
