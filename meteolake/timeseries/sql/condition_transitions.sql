WITH steps AS (
    SELECT country, main AS from_main, lead(main) OVER in_order AS to_main
    FROM observations JOIN dim_city USING (city_id) JOIN dim_weather_condition USING (condition_id)
    WHERE main IS NOT NULL AND country IS NOT NULL
    WINDOW in_order AS (PARTITION BY city_id ORDER BY reading_time)
    QUALIFY lead(reading_time) OVER in_order <= reading_time + INTERVAL 6 HOURS
)
SELECT country, from_main, to_main, count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY country, from_main) AS probability
FROM steps GROUP BY country, from_main, to_main
