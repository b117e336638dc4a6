SELECT * REPLACE (if(isnan(latitude), NULL, latitude) AS latitude, if(isnan(longitude), NULL, longitude) AS longitude)
FROM facts JOIN dim_city USING (city_id) JOIN dim_weather_condition USING (condition_id)
