SELECT *, count(*) OVER (PARTITION BY city_id) AS versions
FROM (SELECT DISTINCT city_id, city_name, latitude, longitude, country, timezone_offset FROM valid_envelopes)
