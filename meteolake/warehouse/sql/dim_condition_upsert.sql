SELECT upserted.*,
    CASE
        WHEN previous.condition_id IS NULL THEN 'inserted'
        WHEN NOT EXISTS (SELECT 1 FROM valid_envelopes AS sent WHERE sent.condition_id = upserted.condition_id)
            THEN 'kept'
        WHEN upserted IS DISTINCT FROM previous THEN 'changed'
        ELSE 'unchanged'
    END AS action
FROM upserted_conditions(valid_envelopes) AS upserted
LEFT JOIN dim_weather_condition AS previous ON previous.condition_id = upserted.condition_id
