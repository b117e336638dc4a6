WITH RECURSIVE hits AS (
    SELECT DISTINCT reading_time::DATE AS reading_date, rule, city_id
    FROM rule_checks(facts) SEMI JOIN located_cities USING (city_id)
    WHERE breached AND rule <> 'humidity' AND reading_time IS NOT NULL
), reachable AS (
    SELECT *, city_id AS reached FROM hits
    UNION
    SELECT reachable.reading_date, reachable.rule, reachable.city_id, neighbour
    FROM reachable JOIN city_links AS link ON link.city_id = reached
    JOIN hits ON (hits.reading_date, hits.rule, hits.city_id) = (reachable.reading_date, reachable.rule, neighbour)
)
SELECT reading_date, rule, city_id, min(reached) AS region_id, count(*) AS region_size FROM reachable GROUP BY ALL
