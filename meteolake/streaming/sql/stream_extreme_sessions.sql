WITH marked AS (
    SELECT *, reading_time > lag(reading_time) OVER (PARTITION BY city_id ORDER BY reading_time)
        + INTERVAL 2 HOURS AS opens
    FROM facts
    WHERE city_id IS NOT NULL AND reading_time IS NOT NULL
        AND (temperature > 35 OR wind_speed > 10 OR visibility < 3000)
)
SELECT city_id, min(reading_time) AS started_at, max(reading_time) AS ended_at, count(*) AS readings,
    count(*) FILTER (temperature > 35) AS high_temp, count(*) FILTER (wind_speed > 10) AS high_wind,
    count(*) FILTER (visibility < 3000) AS low_visibility
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY city_id ORDER BY reading_time) AS session FROM marked)
GROUP BY city_id, session
