WITH kept AS (
    SELECT *, (city_name, latitude, longitude, country, timezone_offset) AS attributes FROM valid_envelopes
    QUALIFY row_number() OVER (PARTITION BY city_id, updated_at ORDER BY _airbyte_ab_id DESC) = 1
), marked AS (
    SELECT *, attributes IS DISTINCT FROM lag(attributes) OVER (PARTITION BY city_id ORDER BY updated_at) AS differs
    FROM kept
), versions AS (
    SELECT city_id, version, city_name, latitude, longitude, country, timezone_offset,
        min(updated_at) AS valid_from, count(*) AS polls
    FROM (SELECT *, sum(differs::INT) OVER (PARTITION BY city_id ORDER BY updated_at)::INT AS version FROM marked)
    GROUP BY ALL
)
SELECT * EXCLUDE (polls), lead(valid_from) OVER (PARTITION BY city_id ORDER BY version) AS valid_to, polls FROM versions
