SELECT ['country_day', 'country', 'day', 'all'][grouping(country, reading_date) + 1] AS level, country, reading_date,
    count(*) AS readings, count(DISTINCT city_id) AS cities, count(*) FILTER (extreme) AS extreme_readings,
    count(DISTINCT city_id) FILTER (extreme) AS extreme_cities, avg(temperature) AS avg_temp
FROM (
    SELECT *, reading_time::DATE AS reading_date, temperature > 35 OR wind_speed > 10 OR visibility < 3000 AS extreme
    FROM readings
)
GROUP BY CUBE (country, reading_date) HAVING count(*) > 0
