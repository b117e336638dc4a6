SELECT city_id, city_name, latitude, longitude, country, timezone_offset FROM valid_envelopes
