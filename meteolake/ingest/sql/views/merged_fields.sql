-- The winning version of each top-level key, after merging some accepted responses into staging.
SELECT id, field, coalesce(value, 'null') AS value, supplied_at, response_id,
    rank() OVER (PARTITION BY id ORDER BY supplied_at DESC, response_id DESC NULLS LAST) > 1 AS carried
FROM (
    SELECT * FROM stamped_fields($input)
    UNION ALL
    SELECT staged.id, updated_at, NULL, member.key, member.value::VARCHAR
    FROM staged_documents AS staged, json_each(doc) AS member
)
QUALIFY row_number() OVER (PARTITION BY id, field ORDER BY supplied_at DESC, response_id DESC NULLS LAST) = 1
