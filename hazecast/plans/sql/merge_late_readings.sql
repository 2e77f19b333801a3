SELECT air_id, timestamp_utc::DATE AS reading_date, city_name, latitude, longitude, timestamp_utc, ds, value, pm10
FROM air
WHERE city_name IS NOT NULL AND timestamp_utc IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY city_name, latitude, longitude, timestamp_utc
                           ORDER BY fetched_at DESC, air_id DESC) = 1
