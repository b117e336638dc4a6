SELECT *, updated_at::DATE AS update_date FROM facts WHERE city_id IS NOT NULL AND updated_at IS NOT NULL
QUALIFY reading_id = min(reading_id) OVER (PARTITION BY city_id, updated_at)
