SELECT count(*) AS alert_count, count(DISTINCT city_name) AS cities_alerting, count(*) = 0 AS all_clear
FROM open_alerts(readings)
