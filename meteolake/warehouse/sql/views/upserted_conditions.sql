-- The condition dimension after loading some valid envelopes.
SELECT condition_id, main, description, icon FROM $input WHERE condition_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY condition_id ORDER BY updated_at DESC, _airbyte_ab_id DESC) = 1
UNION ALL
SELECT * FROM dim_weather_condition ANTI JOIN $input USING (condition_id)
