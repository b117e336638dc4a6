SELECT country, date_trunc('hour', reading_time) AS hour_start, count(*) AS readings,
    count(*) FILTER (temperature > 35 OR wind_speed > 10 OR visibility < 3000) AS extreme_readings,
    avg(temperature) AS avg_temp, max(wind_speed) AS max_wind, min(visibility) AS min_visibility
FROM facts JOIN dim_city USING (city_id) WHERE country IS NOT NULL AND reading_time IS NOT NULL GROUP BY ALL
