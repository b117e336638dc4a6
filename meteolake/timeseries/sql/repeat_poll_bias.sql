WITH measured AS (
    SELECT *, row_number()
        OVER (PARTITION BY city_id, reading_time ORDER BY updated_at DESC, reading_id DESC) = 1 AS counts
    FROM facts WHERE city_id IS NOT NULL AND reading_time IS NOT NULL AND temperature IS NOT NULL
), weighted AS (
    SELECT *, lead(reading_time, 1, reading_time)
        OVER (PARTITION BY city_id, counts ORDER BY reading_time) AS next_time,
        CASE WHEN counts THEN least(epoch(next_time - reading_time), 21600) ELSE 0 END AS weight
    FROM measured
)
SELECT city_id, count(*) AS polls, count(*) FILTER (counts) AS observations, avg(temperature) AS poll_mean,
    avg(temperature) FILTER (counts) AS observation_mean,
    sum(weight * temperature) / nullif(sum(weight), 0) AS time_weighted_mean
FROM weighted GROUP BY city_id
