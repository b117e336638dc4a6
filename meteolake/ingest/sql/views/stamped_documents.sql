SELECT response_id, json_group_object(field, value::JSON)::VARCHAR AS stamped
FROM stamped_fields(accepted_responses) GROUP BY response_id
