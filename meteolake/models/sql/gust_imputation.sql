WITH usable AS (
    SELECT * FROM facts WHERE city_id IS NOT NULL AND wind_speed >= 0
), lines AS (
    SELECT city_id, regr_intercept(wind_gust, wind_speed) AS intercept, regr_slope(wind_gust, wind_speed) AS slope
    FROM usable WHERE wind_gust IS NOT NULL GROUP BY ROLLUP (city_id)
    HAVING count(DISTINCT wind_speed) >= 2 AND (city_id IS NULL OR count(*) >= 10)
), chosen AS (
    SELECT reading_id, usable.city_id, wind_speed, CASE WHEN own.city_id IS NULL THEN 'global' ELSE 'city' END AS model,
        coalesce(own.intercept, overall.intercept) AS intercept, coalesce(own.slope, overall.slope) AS slope
    FROM usable LEFT JOIN lines AS own ON own.city_id = usable.city_id
        LEFT JOIN lines AS overall ON overall.city_id IS NULL
    WHERE wind_gust IS NULL
)
SELECT *, intercept + slope * wind_speed AS imputed_gust FROM chosen
