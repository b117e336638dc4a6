SELECT city_id, reading_time::DATE AS reading_date, count(*) AS readings, count(*) FILTER (is_new) AS new_readings,
    avg(temperature) AS avg_temp, min(temperature) AS min_temp, max(temperature) AS max_temp,
        max(wind_speed) AS max_wind
FROM (SELECT *, false AS is_new FROM facts UNION ALL SELECT *, true FROM appended_facts(valid_envelopes))
WHERE city_id IS NOT NULL AND reading_time IS NOT NULL
GROUP BY ALL
