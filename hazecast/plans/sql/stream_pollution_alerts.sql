WITH high AS (
    SELECT *, timestamp_utc > lag(timestamp_utc) OVER (PARTITION BY city_name ORDER BY timestamp_utc) + INTERVAL 30 HOUR
                  AS opens
    FROM air_once
    WHERE city_name IS NOT NULL AND isfinite(value) AND value > 50 AND timestamp_utc IS NOT NULL
)
SELECT city_name, min(timestamp_utc) AS first_utc, max(timestamp_utc) AS last_utc, count(*) AS readings,
       max(value) AS peak_value
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY city_name ORDER BY timestamp_utc) AS alert FROM high)
GROUP BY city_name, alert
