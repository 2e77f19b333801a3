SELECT city_name, ds, count(*) AS readings, avg(value) AS day_mean, (count(*) OVER week)::INT AS week_days,
       avg(avg(value)) OVER week AS week_mean,
       if(lag(ds) OVER days = ds - 1, lag(avg(value)) OVER days, NULL) AS previous_mean
FROM air_once
WHERE city_name IS NOT NULL AND isfinite(value)
GROUP BY city_name, ds
WINDOW days AS (PARTITION BY city_name ORDER BY ds),
       week AS (days RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
