WITH cities AS (
    SELECT city_id, city_name, timezone_offset FROM valid_envelopes
    QUALIFY row_number() OVER (
        PARTITION BY city_id ORDER BY _airbyte_emitted_at::DATE DESC, updated_at DESC, _airbyte_ab_id DESC
    ) = 1
    UNION ALL
    SELECT city_id, city_name, timezone_offset FROM dim_city ANTI JOIN valid_envelopes USING (city_id)
), loaded AS (
    SELECT city_id, updated_at, false AS is_new FROM facts
    UNION ALL
    SELECT city_id, updated_at, true FROM appended_facts(valid_envelopes)
)
SELECT city_id, city_name, timezone_offset, count(is_new) AS facts, count(*) FILTER (is_new) AS appended,
    max(updated_at) AS newest_update
FROM cities LEFT JOIN loaded USING (city_id)
GROUP BY ALL
