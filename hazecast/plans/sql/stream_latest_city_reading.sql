SELECT city_name, air_id, timestamp_utc, latitude, longitude, value, pm10
FROM air
WHERE city_name IS NOT NULL AND isfinite(value) AND timestamp_utc IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY city_name ORDER BY timestamp_utc DESC, fetched_at DESC, air_id DESC) = 1
