WITH days AS (
    SELECT city_name, measure, ds, if(min(level) = max(level), min(level), NULL) AS steady
    FROM (SELECT city_name, ds, unnest(['pm2_5', 'pm10']) AS measure, unnest([value, pm10]) AS level FROM air
          UNION ALL
          SELECT city_name, ds, unnest(['temperature', 'windspeed']), unnest([temperature, windspeed]) FROM weather)
    WHERE city_name IS NOT NULL AND isfinite(level)
    GROUP BY city_name, measure, ds
)
SELECT city_name, measure, min(ds) AS first_ds, max(ds) AS last_ds, count(*)::INT AS stuck_days, steady AS level
FROM (SELECT *, row_number() OVER (PARTITION BY city_name, measure ORDER BY ds)
                - row_number() OVER (PARTITION BY city_name, measure, steady ORDER BY ds) AS stretch
      FROM days)
WHERE steady IS NOT NULL
GROUP BY city_name, measure, steady, stretch
HAVING count(*) >= 3
