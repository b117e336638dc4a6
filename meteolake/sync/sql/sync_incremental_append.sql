SELECT id, updated_at, previous_cursor, _airbyte_ab_id, _airbyte_emitted_at, _airbyte_data
FROM wrapped_documents
LEFT JOIN (
    SELECT city_id AS id, max(updated_at) AS previous_cursor FROM document_fields(raw_documents) GROUP BY ALL
) USING (id)
WHERE previous_cursor IS NULL OR updated_at > previous_cursor
