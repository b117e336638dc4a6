SELECT reading_id, city_name, reading_time, temperature,
    row_number() OVER (city_day ORDER BY reading_time, reading_id) = 1 AS is_first,
    row_number() OVER (city_day ORDER BY reading_time DESC, reading_id DESC) = 1 AS is_last,
    row_number() OVER (city_day ORDER BY temperature, reading_time, reading_id) = 1 AS is_min,
    row_number() OVER (city_day ORDER BY temperature DESC, reading_time, reading_id) = 1 AS is_max
FROM readings WHERE city_name IS NOT NULL AND reading_time IS NOT NULL AND temperature IS NOT NULL
WINDOW city_day AS (PARTITION BY city_name, reading_time::DATE)
QUALIFY is_first OR is_last OR is_min OR is_max
