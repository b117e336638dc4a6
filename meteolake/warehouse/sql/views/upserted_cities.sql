-- The city dimension after loading some valid envelopes.
SELECT city_id, city_name, latitude, longitude, country, timezone_offset FROM $input
QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY updated_at DESC, _airbyte_ab_id DESC) = 1
UNION ALL
SELECT * FROM dim_city ANTI JOIN $input USING (city_id)
