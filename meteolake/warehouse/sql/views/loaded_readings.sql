-- The readings after loading some valid envelopes.
SELECT *
FROM (SELECT * FROM facts UNION ALL SELECT * FROM appended_facts($input))
JOIN upserted_cities($input) USING (city_id)
JOIN upserted_conditions($input) USING (condition_id)
