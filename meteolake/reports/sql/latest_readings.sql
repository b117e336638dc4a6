SELECT city_name, temperature, feels_like, humidity, condition_desc AS weather_desc, wind_speed, reading_time
FROM current_values(readings)
