SELECT * EXCLUDE (id, updated_at) FROM wrapped_documents
