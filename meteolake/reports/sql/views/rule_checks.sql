-- One row per input row and alert measure that it has a value for.
SELECT *,
    CASE rule
        WHEN 'temperature' THEN temperature WHEN 'wind_speed' THEN wind_speed
        WHEN 'visibility' THEN visibility ELSE humidity
    END::DOUBLE AS value,
    CASE WHEN rule = 'visibility' THEN value < threshold ELSE value > threshold END AS breached
FROM $input,
    (VALUES (1, 'temperature', 35), (2, 'wind_speed', 10), (3, 'visibility', 3000), (4, 'humidity', 85))
        AS rules (rule_order, rule, threshold)
WHERE value IS NOT NULL
