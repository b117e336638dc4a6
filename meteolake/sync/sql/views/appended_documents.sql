SELECT _airbyte_emitted_at, _airbyte_data AS doc FROM raw_envelopes
UNION ALL
SELECT _airbyte_emitted_at, _airbyte_data FROM wrapped_documents
