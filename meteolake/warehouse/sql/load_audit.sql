SELECT 'raw_envelopes' AS table_name, count(*) AS row_count FROM raw_envelopes
UNION ALL SELECT 'fact_weather_readings', count(*) FROM fact_weather_readings
UNION ALL SELECT 'dim_city', count(*) FROM dim_city
UNION ALL SELECT 'dim_weather_condition', count(*) FROM dim_weather_condition
