SELECT *, count(*) AS copies
FROM (
    SELECT _airbyte_ab_id, _airbyte_emitted_at, _airbyte_data,
        CASE
            WHEN object IS NULL THEN 'bad_json'
            WHEN (object ->> '$.id') IS NULL THEN 'missing_id'
            WHEN (object ->> '$.updatedAt') IS NULL THEN 'missing_updated_at'
            ELSE 'bad_value'
        END AS reason,
        CASE WHEN reason = 'bad_value' THEN unconvertible[1] END AS bad_column
    FROM document_fields(raw_documents) WHERE NOT loadable
)
GROUP BY ALL
