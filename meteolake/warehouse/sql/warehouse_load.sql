SELECT 'raw' AS table_name, count(*) AS rows_before, count(*) AS rows_after,
    0::BIGINT AS rows_changed FROM raw_envelopes
UNION ALL
SELECT 'rejects', 0, count(*), 0 FROM document_fields(raw_documents) WHERE NOT loadable
UNION ALL
SELECT 'fact_weather_readings', count(*), count(*) + (SELECT count(*) FROM appended_facts(valid_envelopes)),
    0 FROM facts
UNION ALL
SELECT 'dim_city', count(previous.city_id), count(*),
    count(previous.city_id) FILTER (upserted IS DISTINCT FROM previous)
FROM upserted_cities(valid_envelopes) AS upserted LEFT JOIN dim_city AS previous ON previous.city_id = upserted.city_id
UNION ALL
SELECT 'dim_weather_condition', count(previous.condition_id), count(*),
    count(previous.condition_id) FILTER (upserted IS DISTINCT FROM previous)
FROM upserted_conditions(valid_envelopes) AS upserted
LEFT JOIN dim_weather_condition AS previous ON previous.condition_id = upserted.condition_id
