-- The outcome of each name's newest geocoder response.
SELECT city,
    CASE
        WHEN status_code IS DISTINCT FROM 200 THEN 'http_error'
        WHEN json_type(answer) IS DISTINCT FROM 'ARRAY' THEN 'bad_body'
        WHEN json_array_length(answer) = 0 THEN 'no_match'
        WHEN json_type(answer, '$[0].lat') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            AND json_type(answer, '$[0].lon') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'ok'
        ELSE 'bad_body'
    END AS outcome,
    CASE WHEN outcome = 'ok' THEN (answer ->> '$[0].lat')::DOUBLE END AS lat,
    CASE WHEN outcome = 'ok' THEN (answer ->> '$[0].lon')::DOUBLE END AS lon,
    response_id, status_code
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS answer FROM geocode_responses)
QUALIFY row_number() OVER (PARTITION BY city ORDER BY fetched_at DESC, response_id DESC) = 1
