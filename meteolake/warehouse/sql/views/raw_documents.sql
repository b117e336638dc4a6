SELECT *, _airbyte_data AS doc FROM raw_envelopes
