-- The facts that loading some valid envelopes adds.
SELECT md5(city_id || '|' || updated_at)::UUID::VARCHAR AS reading_id, reading_time, updated_at, city_id, condition_id,
    temperature, feels_like, temp_min, temp_max, humidity, pressure, sea_level, ground_level,
    wind_speed, wind_deg, wind_gust, visibility, cloud_coverage
FROM $input ANTI JOIN fact_weather_readings USING (city_id, updated_at)
QUALIFY row_number() OVER (PARTITION BY city_id, updated_at ORDER BY _airbyte_emitted_at, _airbyte_ab_id) = 1
