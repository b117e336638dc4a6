-- The typed columns of each JSON text `doc`, the columns that do not convert, and whether it can be loaded.
WITH objects AS (
    SELECT *, row_number() OVER () AS row_key,
        CASE WHEN json_valid(doc) THEN CASE WHEN json_type(doc) = 'OBJECT' THEN doc END END AS object
    FROM $input
), paths (name, path, kind) AS (
    VALUES ('city_id', '$.id', 'bigint'), ('condition_id', '$.weather[0].id', 'bigint'),
        ('reading_time', '$.dt', 'epoch'), ('updated_at', '$.updatedAt', 'iso'),
        ('latitude', '$.coord.lat', 'double'), ('longitude', '$.coord.lon', 'double'),
        ('temperature', '$.main.temp', 'double'), ('feels_like', '$.main.feels_like', 'double'),
        ('temp_min', '$.main.temp_min', 'double'), ('temp_max', '$.main.temp_max', 'double'),
        ('wind_speed', '$.wind.speed', 'double'), ('wind_gust', '$.wind.gust', 'double'),
        ('timezone_offset', '$.timezone', 'int'), ('humidity', '$.main.humidity', 'int'),
        ('pressure', '$.main.pressure', 'int'), ('sea_level', '$.main.sea_level', 'int'),
        ('ground_level', '$.main.grnd_level', 'int'), ('wind_deg', '$.wind.deg', 'int'),
        ('visibility', '$.visibility', 'int'), ('cloud_coverage', '$.clouds.all', 'int')
), cells AS (
    SELECT row_key, name, kind, json_extract_string(object, path) AS text,
        regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AS numeric,
        CASE WHEN numeric THEN try_cast(text AS DECIMAL(38, 0)) END AS whole,
        CASE kind
            WHEN 'double' THEN CASE WHEN numeric AND isfinite(try_cast(text AS DOUBLE)) THEN text END
            WHEN 'int' THEN try_cast(whole AS INT)::VARCHAR
            WHEN 'bigint' THEN try_cast(whole AS BIGINT)::VARCHAR
            WHEN 'epoch' THEN CASE WHEN whole BETWEEN 0 AND 253402300799 THEN (whole::BIGINT * 1000000)::VARCHAR END
            WHEN 'iso' THEN CASE
                WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d[T ][\d:.]+') THEN epoch_us(try_cast(text AS TIMESTAMP))
                WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d[T ][\d:.]+(Z|[+-][\d:]+)')
                    THEN epoch_us(try_cast(text AS TIMESTAMPTZ))
            END::VARCHAR
        END AS converted
    FROM objects, paths
), gathered AS (
    SELECT row_key, map(list(name), list(converted)) AS cell,
        list(name ORDER BY name) FILTER (
            converted IS NULL AND text IS NOT NULL AND NOT (kind = 'double' AND text = 'NaN')
        ) AS unconvertible
    FROM cells GROUP BY row_key
)
SELECT objects.* EXCLUDE (row_key), unconvertible,
    cell['city_id']::BIGINT AS city_id, object ->> '$.name' AS city_name, object ->> '$.sys.country' AS country,
    cell['latitude']::DOUBLE AS latitude, cell['longitude']::DOUBLE AS longitude,
    cell['timezone_offset']::INT AS timezone_offset, cell['condition_id']::BIGINT AS condition_id,
    object ->> '$.weather[0].main' AS main, object ->> '$.weather[0].description' AS description,
    object ->> '$.weather[0].icon' AS icon,
    make_timestamp(cell['reading_time']::BIGINT) AS reading_time,
    make_timestamp(cell['updated_at']::BIGINT) AS updated_at,
    cell['temperature']::DOUBLE AS temperature, cell['feels_like']::DOUBLE AS feels_like,
    cell['temp_min']::DOUBLE AS temp_min, cell['temp_max']::DOUBLE AS temp_max, cell['humidity']::INT AS humidity,
    cell['pressure']::INT AS pressure, cell['sea_level']::INT AS sea_level, cell['ground_level']::INT AS ground_level,
    cell['wind_speed']::DOUBLE AS wind_speed, cell['wind_deg']::INT AS wind_deg, cell['wind_gust']::DOUBLE AS wind_gust,
    cell['visibility']::INT AS visibility, cell['cloud_coverage']::INT AS cloud_coverage,
    city_id IS NOT NULL AND updated_at IS NOT NULL AND unconvertible IS NULL AS loadable
FROM objects JOIN gathered USING (row_key)
