SELECT as_of, city_name, rule, value, reading_time
FROM rule_checks(readings)
JOIN (SELECT DISTINCT (updated_at::DATE + 1)::TIMESTAMP AS as_of FROM readings) ON updated_at < as_of
WHERE city_name IS NOT NULL
QUALIFY breached AND row_number() OVER (
    PARTITION BY as_of, city_name, rule ORDER BY reading_time DESC, updated_at DESC, city_id DESC, reading_id DESC
) = 1
