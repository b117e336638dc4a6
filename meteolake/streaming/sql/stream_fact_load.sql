SELECT * FROM appended_facts(valid_envelopes)
