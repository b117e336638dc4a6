SELECT reading_id,
    row_number() OVER (
        PARTITION BY city_name ORDER BY reading_time DESC, updated_at DESC, city_id DESC, reading_id DESC
    ) AS position,
    reading_time, updated_at, city_name, country, latitude, longitude, main AS condition_main,
    description AS condition_desc, icon, temperature, feels_like, humidity, pressure, wind_speed, wind_deg, wind_gust,
    visibility, cloud_coverage
FROM $input
