SELECT *, false AS appended FROM facts
UNION ALL
SELECT *, true FROM appended_facts(valid_envelopes)
