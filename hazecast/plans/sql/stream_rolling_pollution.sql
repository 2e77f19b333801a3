SELECT city_name, window_start, count(*) AS readings, avg(value) AS mean_value, max(value) AS max_value
FROM (SELECT *, time_bucket(INTERVAL 6 HOUR, timestamp_utc) - to_hours(unnest([0, 6, 12, 18])) AS window_start
      FROM air_once
      WHERE city_name IS NOT NULL AND isfinite(value) AND timestamp_utc IS NOT NULL)
GROUP BY city_name, window_start
