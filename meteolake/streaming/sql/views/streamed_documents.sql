-- Staging once all accepted responses have been merged into it.
SELECT id, string_agg(field, ',' ORDER BY field) AS fields, json_group_object(field, value::JSON)::VARCHAR AS doc
FROM merged_fields(accepted_responses) GROUP BY id
