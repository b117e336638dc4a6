SELECT city_id, ['N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW', 'N'][(wind_deg + 22) // 45 + 1] AS sector,
    count(*) AS readings, count(*) / sum(count(*)) OVER (PARTITION BY city_id) AS share,
    count(*) FILTER (wind_speed > 10) AS high_wind, avg(wind_speed) AS avg_wind, max(wind_gust) AS max_gust
FROM facts WHERE city_id IS NOT NULL AND wind_deg BETWEEN 0 AND 360 AND wind_speed > 0
GROUP BY city_id, sector
