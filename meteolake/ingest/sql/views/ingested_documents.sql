-- Staging after an ingest of the listed places.
SELECT id, json_group_object(field, value::JSON)::VARCHAR AS doc FROM merged_fields(listed_responses) GROUP BY id
