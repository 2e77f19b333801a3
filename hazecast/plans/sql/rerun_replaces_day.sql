SELECT row_id, ds, written_at, city_name, value, pm10, timestamp_utc, prediction
FROM archive
QUALIFY written_at = max(written_at) OVER (PARTITION BY ds) AND ds > min(ds) OVER ()
