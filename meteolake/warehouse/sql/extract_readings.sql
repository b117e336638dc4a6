SELECT reading_time, updated_at, city_id, condition_id, temperature, feels_like, temp_min, temp_max, humidity,
    pressure, sea_level, ground_level, wind_speed, wind_deg, wind_gust, visibility, cloud_coverage
FROM valid_envelopes
