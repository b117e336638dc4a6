SELECT city_name, temperature, condition_desc, 100 * temperature / nullif(sum(temperature) OVER (), 0) AS share_pct
FROM current_values(readings) WHERE temperature >= 0
