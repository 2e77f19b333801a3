WITH measures AS (
    SELECT ds, unnest(['pm2_5', 'pm10']) AS measure, unnest([value, pm10]) AS level FROM air
    UNION ALL
    SELECT ds, unnest(['temperature', 'windspeed', 'precipitation']), unnest([temperature, windspeed, precipitation])
    FROM weather
)
SELECT ds, measure, count(*) AS row_count, count(*) FILTER (level IS NULL) AS null_count,
       count(*) FILTER (NOT isfinite(level)) AS non_finite_count, count(*) FILTER (finite < 0) AS negative_count,
       min(finite) AS min_value, max(finite) AS max_value, avg(finite) AS mean_value, stddev_pop(finite) AS std_value
FROM (SELECT *, if(isfinite(level), level, NULL) AS finite FROM measures)
GROUP BY ds, measure
