SELECT city_name, temperature, printf('%.1f°C', temperature) AS label, 35::DOUBLE AS threshold, humidity, wind_speed
FROM current_values(readings)
