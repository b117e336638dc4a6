SELECT list_id, position, city,
    CASE WHEN lat IS NULL THEN 'geocode_failed' WHEN fetched_at IS NULL THEN 'weather_failed' ELSE 'ok' END AS outcome,
    lat, lon, fetched_at AS updated_at, temperature, description
FROM list_entries LEFT JOIN first_matches USING (city) LEFT JOIN newest_responses USING (lat, lon)
