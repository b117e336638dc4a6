SELECT list_id, (generate_subscripts(names, 1) - 1)::INT AS position,
    regexp_replace(unnest(names), '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS city
FROM (SELECT list_id, string_split(coalesce(city_list, 'Lagos'), ',') AS names FROM location_lists)
