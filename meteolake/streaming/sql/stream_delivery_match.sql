SELECT response_id, poll.city_id, fetched_at, min(_airbyte_emitted_at) AS delivered_at,
    delivered_at IS NOT NULL AS on_time
FROM accepted_responses AS poll
LEFT JOIN document_fields(raw_documents) AS sent ON sent.city_id = poll.city_id AND sent.updated_at = fetched_at
    AND _airbyte_emitted_at BETWEEN fetched_at AND fetched_at + INTERVAL 1 HOUR
GROUP BY response_id, poll.city_id, fetched_at
