SELECT *, false AS streamed FROM appended_facts(valid_envelopes)
UNION ALL
SELECT *, true FROM appended_facts(valid_streamed_envelopes) ANTI JOIN valid_envelopes USING (city_id, updated_at)
