WITH keyed AS (SELECT * EXCLUDE (reading_id) FROM facts WHERE city_id IS NOT NULL AND updated_at IS NOT NULL)
SELECT 'null_key' AS check_name, count(*) AS violations FROM facts WHERE city_id IS NULL OR updated_at IS NULL
UNION ALL
SELECT 'repeated_key', count(*) - count(DISTINCT (city_id, updated_at)) FROM keyed
UNION ALL
SELECT 'conflicting_key', count(*)
FROM (SELECT 1 FROM (SELECT DISTINCT * FROM keyed) GROUP BY city_id, updated_at HAVING count(*) > 1)
UNION ALL
SELECT 'unknown_city', count(city_id) FROM facts ANTI JOIN dim_city USING (city_id)
UNION ALL
SELECT 'no_condition', count(*) FROM facts WHERE condition_id IS NULL
UNION ALL
SELECT 'unknown_condition', count(condition_id) FROM facts ANTI JOIN dim_weather_condition USING (condition_id)
UNION ALL
SELECT 'bad_reading_time', count(*) FROM facts WHERE reading_time IS NULL OR reading_time > updated_at
UNION ALL
SELECT 'unused_city', count(*) FROM dim_city ANTI JOIN facts USING (city_id)
UNION ALL
SELECT 'shared_name', count(*)
FROM dim_city AS one SEMI JOIN dim_city AS other ON one.city_name = other.city_name AND one.city_id <> other.city_id
