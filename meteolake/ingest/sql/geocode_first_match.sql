SELECT * FROM first_matches
