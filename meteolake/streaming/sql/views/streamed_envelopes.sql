-- One stamped document per accepted response row.
SELECT response_id, stamped AS doc,
    printf('response-%016X', (response_id::HUGEINT + 9223372036854775808)::UBIGINT) AS _airbyte_ab_id
FROM accepted_responses JOIN stamped_documents USING (response_id)
