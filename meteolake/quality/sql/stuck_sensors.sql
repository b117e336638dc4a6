WITH steps AS (
    SELECT city_id, reading_time, temperature, temperature <> lag(temperature) OVER in_order AS moved,
        lead(reading_time) OVER in_order AS next_time
    FROM observations WHERE temperature IS NOT NULL
    WINDOW in_order AS (PARTITION BY city_id ORDER BY reading_time)
)
SELECT city_id, temperature, min(reading_time) AS stuck_from, max(reading_time) AS stuck_until,
    last(next_time ORDER BY reading_time) AS recovered_at, count(*) AS observations
FROM (SELECT *, count(*) FILTER (moved) OVER (PARTITION BY city_id ORDER BY reading_time) AS spell FROM steps)
GROUP BY city_id, spell, temperature
HAVING count(*) >= 12 AND stuck_until >= stuck_from + INTERVAL 12 HOURS
