SELECT city_name, rule,
    CASE
        WHEN earlier.breached AND later.breached THEN if(earlier.value <> later.value, 'changed', NULL)
        WHEN later.breached THEN 'opened'
        WHEN earlier.breached THEN 'cleared'
    END AS change,
    earlier.value AS old_value, later.value AS new_value
FROM newest_checks(readings) AS earlier FULL JOIN newest_checks(readings_after_load) AS later USING (city_name, rule)
WHERE change IS NOT NULL
