SELECT id, updated_at, fields, city_name, temperature, wind_gust, visibility FROM document_fields(streamed_documents)
