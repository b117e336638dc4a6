SELECT upserted.*,
    CASE
        WHEN previous.city_id IS NULL THEN 'inserted'
        WHEN upserted.city_id NOT IN (SELECT city_id FROM valid_envelopes) THEN 'kept'
        WHEN upserted IS DISTINCT FROM previous THEN 'changed'
        ELSE 'unchanged'
    END AS action
FROM upserted_cities(valid_envelopes) AS upserted LEFT JOIN dim_city AS previous ON previous.city_id = upserted.city_id
