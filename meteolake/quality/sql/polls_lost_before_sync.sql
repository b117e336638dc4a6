WITH raw_keys AS (
    SELECT DISTINCT city_id, updated_at AS fetched_at, true AS in_raw FROM document_fields(raw_documents)
)
SELECT city_id, count(*) AS polls, count(in_raw) AS replicated,
    count(*) FILTER (in_raw IS NULL AND fetched_at < newest) AS lost,
    count(*) FILTER (in_raw IS NULL AND (newest IS NULL OR fetched_at > newest)) AS pending
FROM (SELECT DISTINCT city_id, fetched_at FROM accepted_responses)
LEFT JOIN raw_keys USING (city_id, fetched_at)
LEFT JOIN (SELECT city_id, max(fetched_at) AS newest FROM raw_keys GROUP BY city_id) USING (city_id)
GROUP BY city_id
