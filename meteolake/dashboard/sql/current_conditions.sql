SELECT reading_time, updated_at, * EXCLUDE (reading_time, updated_at) FROM current_values(readings)
