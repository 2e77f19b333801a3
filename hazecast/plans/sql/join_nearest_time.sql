SELECT air_id, a.city_name, timestamp_utc, value, weather_id, weather_utc, temperature, windspeed
FROM air a
LEFT JOIN weather w
  ON a.city_name = w.city_name
 AND weather_utc BETWEEN timestamp_utc - INTERVAL 3 HOUR AND timestamp_utc + INTERVAL 3 HOUR
WHERE a.city_name IS NOT NULL AND timestamp_utc IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY air_id ORDER BY abs(epoch_us(weather_utc) - epoch_us(timestamp_utc)), weather_utc, weather_id DESC
) = 1
