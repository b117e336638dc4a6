SELECT _airbyte_ab_id, reading_time, updated_at, city_id, condition_id, temperature, feels_like, temp_min, temp_max,
    humidity, pressure, sea_level, ground_level, wind_speed, wind_deg, wind_gust, visibility, cloud_coverage
FROM document_fields(raw_documents) ANTI JOIN fact_weather_readings USING (city_id, updated_at)
WHERE object IS NOT NULL AND unconvertible IS NULL
