SELECT * FROM accepted_responses
    SEMI JOIN (SELECT * FROM first_matches SEMI JOIN list_entries USING (city)) USING (lat, lon)
