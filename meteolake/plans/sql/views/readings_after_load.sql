SELECT * FROM loaded_readings(valid_envelopes)
