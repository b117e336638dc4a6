SELECT city_id, hour(reading_time + to_seconds(coalesce(timezone_offset, 0)))::INT AS local_hour,
    count(*) AS observations, count(*) FILTER (temperature > 35) AS hot, count(*) FILTER (wind_speed > 10) AS windy,
    count(*) FILTER (visibility < 3000) AS low_visibility, count(*) FILTER (humidity > 85) AS humid,
    count(*) FILTER (temperature > 35 OR wind_speed > 10 OR visibility < 3000 OR humidity > 85) / count(*) AS risk_share
FROM observations JOIN dim_city USING (city_id) GROUP BY ALL
