SELECT * FROM loaded_readings(cycle_envelopes)
