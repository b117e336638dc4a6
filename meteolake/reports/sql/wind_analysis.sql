SELECT city_name, avg_wind, max_wind, avg_gust FROM city_statistics(readings)
