SELECT lat, lon, fetched_at AS updated_at, body
FROM newest_responses SEMI JOIN (SELECT * FROM first_matches SEMI JOIN list_entries USING (city)) USING (lat, lon)
