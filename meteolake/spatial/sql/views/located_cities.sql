SELECT city_id, radians(latitude) AS north, radians(longitude) AS east
FROM dim_city WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
