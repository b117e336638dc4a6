WITH kept AS (
    SELECT date_trunc('hour', _airbyte_emitted_at) AS sync_hour,
        (epoch_us(_airbyte_emitted_at) - epoch_us(updated_at)) / 1e6 AS lag,
        (epoch_us(updated_at) - epoch_us(reading_time)) / 1e6 AS age
    FROM valid_envelopes
    QUALIFY row_number() OVER (PARTITION BY city_id, updated_at ORDER BY _airbyte_emitted_at, _airbyte_ab_id) = 1
)
SELECT sync_hour, count(*) AS documents, count(*) FILTER (lag > 3600) AS late,
    list(lag ORDER BY lag)[(count(*) + 1) // 2] AS median_lag,
    list(lag ORDER BY lag)[(95 * count(*) + 99) // 100] AS p95_lag, max(lag) AS max_lag,
    list(age ORDER BY age NULLS LAST)[(count(age) + 1) // 2] AS median_age
FROM kept GROUP BY sync_hour
