SELECT reading_id, city_name,
    row_number() OVER (PARTITION BY city_name ORDER BY reading_time, updated_at, city_id, reading_id) AS position,
    reading_time, temperature
FROM readings QUALIFY count(*) OVER () > 3
