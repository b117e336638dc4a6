-- Every city compared with every other.
SELECT one.city_id, other.city_id AS neighbour,
    2 * 6371 * asin(least(1, sqrt(
        sin((one.north - other.north) / 2) ^ 2
            + cos(one.north) * cos(other.north) * sin((one.east - other.east) / 2) ^ 2
    ))) AS km
FROM located_cities AS one JOIN located_cities AS other ON one.city_id <> other.city_id
WHERE km <= 25
