SELECT city_id, measure, count(*) AS readings, count(*) FILTER (alarm) AS false_alarms, min(value) AS least,
    max(value) AS greatest, max(updated_at) AS last_fetched
FROM facts, LATERAL (
    VALUES ('temperature', temperature, -90, 60, temperature > 35), ('humidity', humidity, 0, 100, humidity > 85),
        ('pressure', pressure, 850, 1100, false), ('wind_speed', wind_speed, 0, 120, wind_speed > 10),
        ('visibility', visibility, 0, 100000, visibility < 3000), ('cloud_coverage', cloud_coverage, 0, 100, false)
) AS checks (measure, value, low, high, alarm)
WHERE city_id IS NOT NULL AND value NOT BETWEEN low AND high
GROUP BY city_id, measure
