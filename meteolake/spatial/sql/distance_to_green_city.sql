WITH RECURSIVE statuses AS (
    SELECT reading_time::DATE AS reading_date, city_id, count(*) FILTER (temperature > 35 OR wind_speed > 10) > 0 AS red
    FROM facts SEMI JOIN located_cities USING (city_id) WHERE reading_time IS NOT NULL GROUP BY ALL
), ways (reading_date, city_id, distance_km) USING KEY (reading_date, city_id) AS (
    SELECT reading_date, city_id, 0::DOUBLE FROM statuses WHERE NOT red
    UNION ALL
    SELECT way.reading_date, neighbour, min(way.distance_km + km)
    FROM ways AS way JOIN city_links AS link ON link.city_id = way.city_id
    LEFT JOIN recurring.ways AS known ON known.reading_date = way.reading_date AND known.city_id = neighbour
    WHERE known.distance_km IS NULL OR way.distance_km + km < known.distance_km
    GROUP BY way.reading_date, neighbour
)
SELECT reading_date, city_id, distance_km FROM statuses LEFT JOIN ways USING (reading_date, city_id) WHERE red
