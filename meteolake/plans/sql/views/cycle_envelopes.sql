-- The loadable documents after an ingest. There is one per city, so their envelopes need no real ids or times.
SELECT *, id AS _airbyte_ab_id, 0 AS _airbyte_emitted_at FROM document_fields(ingested_documents) WHERE loadable
