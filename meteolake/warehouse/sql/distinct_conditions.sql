SELECT *, count(*) OVER (PARTITION BY condition_id) AS versions
FROM (SELECT DISTINCT condition_id, main, description, icon FROM valid_envelopes)
