SELECT city_name, avg_humidity, avg_pressure, avg_visibility FROM city_statistics(readings)
