SELECT city_name, readings, avg_temp, min_temp, max_temp, std_dev FROM city_statistics(readings_after_load)
