SELECT city_id, local_date, count(*) AS readings, avg(temperature) AS avg_temp, min(temperature) AS min_temp,
    max(temperature) AS max_temp, max(wind_speed) AS max_wind, min(visibility) AS min_visibility,
    any_value(description ORDER BY frequency DESC, description) AS prevailing_desc
FROM (
    SELECT *, (reading_time + to_seconds(coalesce(timezone_offset, 0)))::DATE AS local_date,
        count(*) OVER (PARTITION BY city_id, local_date, description) AS frequency
    FROM readings WHERE reading_time IS NOT NULL
)
GROUP BY city_id, local_date
