WITH checks AS (
    SELECT *,
        min(reading_time) FILTER (NOT breached)
            OVER (PARTITION BY city_id, rule ORDER BY reading_time DESC) AS cleared_at
    FROM rule_checks(observations)
)
SELECT city_id, rule, min(reading_time) AS started_at, max(reading_time) AS last_breach_at, cleared_at,
    count(*) AS observations, CASE WHEN rule = 'visibility' THEN min(value) ELSE max(value) END AS peak
FROM checks WHERE breached GROUP BY city_id, rule, cleared_at
