SELECT city_name, temperature, reading_time FROM readings WHERE temperature > 35
