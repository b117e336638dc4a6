SELECT DISTINCT response_id, reason IS NULL AS accepted,
    CASE WHEN reason = 'bad_id' THEN 'upsert' WHEN NOT accepted THEN 'fetch' END AS stage, reason,
    CASE WHEN accepted THEN city_id END AS city_id, CASE WHEN accepted THEN fetched_at END AS updated_at, stamped AS doc
FROM (
    SELECT *,
        CASE
            WHEN status_code IS NULL THEN 'no_answer'
            WHEN status_code <> 200 THEN 'http_error'
            WHEN object IS NULL THEN 'bad_json'
            WHEN city_id IS NULL THEN 'bad_id'
        END AS reason
    FROM document_fields(response_documents)
) LEFT JOIN stamped_documents USING (response_id)
