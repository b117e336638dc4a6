SELECT * FROM document_fields(raw_documents) WHERE loadable
