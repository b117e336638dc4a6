SELECT id, updated_at,
    CASE
        WHEN id NOT IN (SELECT id FROM staged_documents) THEN 'inserted'
        WHEN taken IS NULL THEN 'untouched'
        ELSE 'updated'
    END AS action,
    coalesce(taken, 0) AS responses, temperature, wind_gust, visibility
FROM document_fields(ingested_documents)
LEFT JOIN (SELECT city_id AS id, count(DISTINCT response_id) AS taken FROM listed_responses GROUP BY ALL) USING (id)
