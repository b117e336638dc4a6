WITH polled AS (
    SELECT lat, lon, city_id FROM accepted_responses
    QUALIFY row_number() OVER (PARTITION BY lat, lon ORDER BY fetched_at DESC, response_id DESC) = 1
), checks AS (
    SELECT * FROM rule_checks(readings)
    QUALIFY row_number() OVER (
        PARTITION BY city_id, rule ORDER BY reading_time DESC, updated_at DESC, reading_id DESC
    ) = 1
), watched AS (
    SELECT city_id, true AS has_data, string_agg(rule, ',' ORDER BY rule_order) FILTER (breached) AS breaches
    FROM checks GROUP BY city_id
)
SELECT DISTINCT list_id, city, city_id,
    CASE
        WHEN city_id IS NULL THEN 'unresolved'
        WHEN has_data IS NULL THEN 'no_data'
        WHEN breaches IS NULL THEN 'clear'
        ELSE 'alert'
    END AS state,
    coalesce(breaches, '') AS alerts
FROM list_entries
LEFT JOIN first_matches USING (city) LEFT JOIN polled USING (lat, lon) LEFT JOIN watched USING (city_id)
