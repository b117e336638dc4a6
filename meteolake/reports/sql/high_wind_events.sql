SELECT city_name, wind_speed, reading_time FROM readings WHERE wind_speed > 10
