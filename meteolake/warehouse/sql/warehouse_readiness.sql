SELECT 0 AS missing_tables, count(*) AS readings, (SELECT count(*) FROM dim_city) AS cities, count(*) > 0 AS ready
FROM readings
