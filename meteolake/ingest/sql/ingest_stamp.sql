SELECT response_id, city_id, fetched_at AS updated_at, stamped AS doc
FROM accepted_responses JOIN stamped_documents USING (response_id)
