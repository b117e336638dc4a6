-- The rule checks of some readings that are each name's newest, and breaches.
SELECT * FROM rule_checks($input) WHERE city_name IS NOT NULL
QUALIFY breached AND row_number() OVER (
    PARTITION BY city_name, rule ORDER BY reading_time DESC, updated_at DESC, city_id DESC, reading_id DESC
) = 1
