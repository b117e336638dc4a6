SELECT *, window_count >= 6 AND abs(temperature - window_mean) > 3 * window_std + 0.001 AS anomaly
FROM (
    SELECT city_id, reading_time, temperature, count(*) OVER past_day AS window_count,
        avg(temperature) OVER past_day AS window_mean, stddev_samp(temperature) OVER past_day AS window_std
    FROM observations WHERE temperature IS NOT NULL
    WINDOW past_day AS (
        PARTITION BY city_id ORDER BY reading_time
        RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
    )
)
