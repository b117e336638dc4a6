SELECT * FROM facts WHERE city_id IS NOT NULL AND reading_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY city_id, reading_time ORDER BY updated_at DESC NULLS LAST, reading_id DESC) = 1
