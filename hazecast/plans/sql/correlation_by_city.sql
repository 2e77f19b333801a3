WITH cells AS (
    SELECT city_name, unnest(['pm2_5', 'pm2_5', 'pm10', 'pm10']) AS pollutant, unnest([value, value, pm10, pm10]) AS y,
           unnest(['temperature', 'windspeed', 'temperature', 'windspeed']) AS factor,
           unnest([temperature, windspeed, temperature, windspeed]) AS x
    FROM archive
)
SELECT city_name, pollutant, factor, count(x) AS pairs,
       if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS pearson
FROM (SELECT * REPLACE (if(isfinite(x) AND isfinite(y), x, NULL) AS x, if(isfinite(x) AND isfinite(y), y, NULL) AS y)
      FROM cells)
GROUP BY city_name, pollutant, factor
