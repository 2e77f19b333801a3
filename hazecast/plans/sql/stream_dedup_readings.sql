SELECT air_id, ds, fetched_at, city_name, value, pm10, time_text
FROM air_once
