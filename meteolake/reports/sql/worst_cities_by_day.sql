WITH worst AS (
    SELECT *, reading_time::DATE AS reading_date, CASE WHEN rule = 'visibility' THEN value ELSE -value END AS mildness
    FROM rule_checks(readings) WHERE rule <> 'humidity' AND reading_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY reading_date, city_id, rule ORDER BY mildness, reading_time) = 1
)
SELECT reading_date, rule AS measure,
    row_number() OVER (PARTITION BY reading_date, rule ORDER BY mildness, city_id)::INT AS position,
    city_id, city_name, value, reading_time
FROM worst QUALIFY position <= 10
