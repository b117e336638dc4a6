-- The rounded statistics of some readings, per city name.
SELECT city_name, count(temperature) AS readings, round_even(avg(temperature) * 100, 0) / 100 AS avg_temp,
    round_even(min(temperature) * 100, 0) / 100 AS min_temp, round_even(max(temperature) * 100, 0) / 100 AS max_temp,
    round_even(stddev_samp(temperature) * 100, 0) / 100 AS std_dev,
    round_even(avg(wind_speed) * 100, 0) / 100 AS avg_wind, round_even(max(wind_speed) * 100, 0) / 100 AS max_wind,
    round_even(avg(wind_gust) * 100, 0) / 100 AS avg_gust, round_even(avg(humidity) * 10, 0) / 10 AS avg_humidity,
    round_even(avg(pressure) * 10, 0) / 10 AS avg_pressure, round_even(avg(visibility) * 10, 0) / 10 AS avg_visibility
FROM $input WHERE city_name IS NOT NULL GROUP BY city_name
