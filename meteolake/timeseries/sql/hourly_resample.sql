WITH steps AS (
    SELECT city_id, reading_time, temperature,
        lead(reading_time) OVER in_order AS next_time, lead(temperature) OVER in_order AS next_temperature
    FROM observations WHERE temperature IS NOT NULL
    WINDOW in_order AS (PARTITION BY city_id ORDER BY reading_time)
)
SELECT city_id, reading_time AS hour_start, temperature, false AS interpolated
FROM steps WHERE reading_time = date_trunc('hour', reading_time)
UNION ALL
SELECT city_id, date_trunc('hour', reading_time) + to_hours(ahead) AS hour_start,
    temperature
        + (next_temperature - temperature) * epoch(hour_start - reading_time) / epoch(next_time - reading_time),
    true
FROM steps, generate_series(1, 6) AS hours (ahead)
WHERE next_time <= reading_time + INTERVAL 6 HOURS AND hour_start < next_time
