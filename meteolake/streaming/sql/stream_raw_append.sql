-- The emit time is that of the run, so it is left out.
SELECT _airbyte_ab_id, doc AS _airbyte_data, city_id, updated_at FROM document_fields(streamed_envelopes)
