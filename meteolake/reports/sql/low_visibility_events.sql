SELECT city_name, visibility, reading_time FROM readings WHERE visibility < 3000
