-- The stored facts with NaN as null.
SELECT * REPLACE (
    if(isnan(temperature), NULL, temperature) AS temperature, if(isnan(feels_like), NULL, feels_like) AS feels_like,
    if(isnan(temp_min), NULL, temp_min) AS temp_min, if(isnan(temp_max), NULL, temp_max) AS temp_max,
    if(isnan(wind_speed), NULL, wind_speed) AS wind_speed, if(isnan(wind_gust), NULL, wind_gust) AS wind_gust
)
FROM fact_weather_readings
