WITH hours AS (
    SELECT city_id, date_trunc('hour', reading_time) AS hour_start, avg(temperature) AS temperature
    FROM facts WHERE temperature IS NOT NULL GROUP BY ALL
)
SELECT own.city_id, own.hour_start, own.temperature, count(*) AS neighbours,
    median(near.temperature) AS neighbour_median,
    abs(own.temperature - neighbour_median) > 5 AS suspect
FROM hours AS own JOIN city_links USING (city_id)
JOIN hours AS near ON near.city_id = neighbour AND near.hour_start = own.hour_start
GROUP BY own.city_id, own.hour_start, own.temperature HAVING count(*) >= 2
