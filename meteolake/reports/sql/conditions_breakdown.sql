SELECT city_name, description AS weather_desc, count(*) AS count,
    row_number() OVER (PARTITION BY city_name ORDER BY count(*) DESC, description)::INT AS position
FROM readings WHERE city_name IS NOT NULL AND description IS NOT NULL GROUP BY city_name, description
