WITH RECURSIVE objects AS (
    SELECT row_number() OVER () AS document, _airbyte_emitted_at AS emitted_at, object
    FROM document_fields(raw_documents) WHERE object IS NOT NULL
), nodes AS (
    SELECT document, emitted_at, member.key AS path, member.type, member.value FROM objects, json_each(object) AS member
    UNION ALL
    SELECT document, emitted_at, nodes.path || CASE WHEN nodes.type = 'ARRAY' THEN '[]' ELSE '.' || member.key END,
        member.type, member.value
    FROM nodes, json_each(nodes.value) AS member WHERE nodes.type IN ('OBJECT', 'ARRAY')
)
SELECT path,
    CASE WHEN type = 'VARCHAR' THEN 'string' WHEN type IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
        ELSE lower(type) END
        AS json_type,
    count(DISTINCT document) AS documents, min(emitted_at) AS first_seen, max(emitted_at) AS last_seen
FROM nodes GROUP BY ALL
