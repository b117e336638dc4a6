SELECT _airbyte_ab_id, _airbyte_emitted_at, _airbyte_data,
    CASE
        WHEN NOT loadable THEN 'invalid'
        WHEN loaded IS NULL THEN 'unloaded'
        WHEN updated_at = max(updated_at) FILTER (loadable) OVER (PARTITION BY city_id) THEN 'cursor'
        ELSE 'archived'
    END AS status,
    if(status = 'archived', 'archive', 'raw') AS stored_in
FROM document_fields(raw_documents)
LEFT JOIN (SELECT DISTINCT city_id, updated_at, true AS loaded FROM facts) USING (city_id, updated_at)
