SELECT least(floor(windspeed / 5) * 5, 40)::INT AS wind_from, precipitation > 0 AS rainy, count(*) AS pairs,
       count(DISTINCT city_name) AS cities, avg(value) AS mean_value, median(value) AS median_value,
       max(value) AS max_value
FROM pairs
WHERE isfinite(value) AND isfinite(windspeed) AND isfinite(precipitation) AND windspeed >= 0
GROUP BY ALL
