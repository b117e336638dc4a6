WITH sides AS (
    SELECT *, 'raw' AS side FROM valid_envelopes
    QUALIFY row_number() OVER (PARTITION BY city_id, updated_at ORDER BY _airbyte_emitted_at DESC,
        _airbyte_ab_id DESC) = 1
    UNION ALL BY NAME
    SELECT *, 'fact' AS side FROM facts WHERE city_id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY city_id, updated_at ORDER BY reading_id) = 1
), compared AS (
    SELECT city_id, updated_at, string_agg(side, '+' ORDER BY side) AS found_in,
        count(DISTINCT (
            reading_time, condition_id, temperature, feels_like, temp_min, temp_max, humidity, pressure, sea_level,
            ground_level, wind_speed, wind_deg, wind_gust, visibility, cloud_coverage
        )) AS variants
    FROM sides GROUP BY ALL
)
SELECT city_id, updated_at::DATE AS update_date,
    count(*) FILTER (found_in = 'raw') AS only_raw, count(*) FILTER (found_in = 'fact') AS only_fact,
    count(*) FILTER (found_in = 'fact+raw' AND variants = 1) AS same, count(*) FILTER (variants = 2) AS differing
FROM compared GROUP BY ALL
