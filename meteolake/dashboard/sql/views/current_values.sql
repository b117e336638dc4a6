-- `any_value` takes the first value that is not null.
SELECT city_name, any_value(COLUMNS(* EXCLUDE (city_name, reading_id, position)) ORDER BY position)
FROM feed($input) WHERE city_name IS NOT NULL GROUP BY city_name
