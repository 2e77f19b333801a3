WITH cells AS (
    FROM (VALUES ('temperature'), ('windspeed'), ('precipitation')) f(factor), (VALUES (0), (1), (2), (3)) l(lag_days)
),
pollution AS (SELECT city_name, ds, avg(value) AS y FROM air_once WHERE isfinite(value) GROUP BY ALL),
factors AS (
    SELECT city_name, ds AS earlier, factor, avg(level) AS x
    FROM weather_once UNPIVOT (level FOR factor IN (temperature, windspeed, precipitation))
    WHERE isfinite(level)
    GROUP BY ALL
),
matches AS (
    SELECT factor, ds - earlier AS lag_days, x, y FROM pollution JOIN factors USING (city_name)
)
SELECT factor, lag_days::INT AS lag_days, count(x) AS pairs,
       if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS pearson
FROM cells LEFT JOIN matches USING (factor, lag_days)
GROUP BY ALL
