-- The top-level keys and values of some accepted responses, once stamped.
SELECT city_id AS id, fetched_at AS supplied_at, response_id, member.key AS field, member.value::VARCHAR AS value
FROM $input, json_each(body) AS member WHERE member.key <> 'updatedAt'
UNION
SELECT city_id, fetched_at, response_id, 'updatedAt', '"' || stamp || '"' FROM $input
