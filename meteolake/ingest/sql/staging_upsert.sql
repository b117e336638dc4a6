SELECT id, field, value, value = 'null' AS is_null, supplied_at, response_id, carried
FROM merged_fields(accepted_responses)
