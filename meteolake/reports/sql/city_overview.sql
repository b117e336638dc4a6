SELECT city_name, country, latitude, longitude FROM dim_city
