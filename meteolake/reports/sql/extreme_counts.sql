SELECT count(*) FILTER (temperature > 35) AS high_temp, count(*) FILTER (wind_speed > 10) AS high_wind,
    count(*) FILTER (visibility < 3000) AS low_visibility
FROM readings
