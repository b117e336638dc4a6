SELECT row_number() OVER (ORDER BY reading_time DESC, updated_at DESC, city_id DESC, reading_id DESC) AS position,
    reading_time, city_name, temperature, feels_like, humidity, pressure, wind_speed, visibility, cloud_coverage,
    description AS condition_desc
FROM readings
