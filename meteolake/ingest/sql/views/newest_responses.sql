-- The newest response at each place, if it holds a document.
SELECT * FROM document_fields(response_documents)
QUALIFY row_number() OVER (PARTITION BY lat, lon ORDER BY fetched_at DESC, response_id DESC) = 1
    AND status_code = 200 AND object IS NOT NULL
