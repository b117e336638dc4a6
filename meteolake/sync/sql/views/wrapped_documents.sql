-- The staged documents in the envelopes of a sync at the default time.
SELECT id, updated_at, md5('2024-03-15 00:00:00|' || id || '|' || updated_at)::UUID::VARCHAR AS _airbyte_ab_id,
    TIMESTAMP '2024-03-15' AS _airbyte_emitted_at, doc AS _airbyte_data
FROM staged_documents
