-- They share one emit time, so the least response id comes first.
SELECT * REPLACE (response_id AS _airbyte_ab_id), 0 AS _airbyte_emitted_at
FROM document_fields(streamed_envelopes) WHERE loadable
