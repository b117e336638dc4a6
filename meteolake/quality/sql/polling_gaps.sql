WITH steps AS (
    SELECT city_id, updated_at AS gap_start,
        lead(updated_at) OVER (PARTITION BY city_id ORDER BY updated_at) AS next_poll,
        (SELECT max(updated_at) FROM facts) AS now
    FROM (SELECT DISTINCT city_id,
        updated_at FROM facts SEMI JOIN dim_city USING (city_id) WHERE updated_at IS NOT NULL)
)
SELECT city_id, CASE WHEN next_poll IS NULL THEN 'stale' ELSE 'outage' END AS kind, gap_start,
    coalesce(next_poll, now) AS gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM steps WHERE gap_seconds > 6 * 3600
UNION ALL
SELECT city_id, 'never', NULL, NULL, NULL FROM dim_city ANTI JOIN steps USING (city_id)
