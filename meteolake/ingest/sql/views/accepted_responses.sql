-- The usable responses, with the stamp that each one gets.
SELECT *, strftime(fetched_at, '%Y-%m-%dT%H:%M:%S.%fZ') AS stamp
FROM document_fields(response_documents) WHERE status_code = 200 AND city_id IS NOT NULL
