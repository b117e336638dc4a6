SELECT object ->> '$._id' AS document_id, updated_at,
    count(DISTINCT updated_at) OVER (PARTITION BY document_id) AS versions, _airbyte_emitted_at, doc AS _airbyte_data
FROM document_fields(appended_documents) WHERE document_id IS NOT NULL AND updated_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY document_id ORDER BY updated_at DESC, _airbyte_emitted_at DESC, doc DESC) = 1
