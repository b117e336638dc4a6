SELECT condition_id, main, description, icon FROM valid_envelopes
