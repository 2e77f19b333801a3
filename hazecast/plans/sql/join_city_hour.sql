SELECT air_id, a.city_name, date_trunc('hour', timestamp_utc) AS hour_utc, value, pm10, weather_id, weather_utc,
       temperature, windspeed, precipitation
FROM air a
JOIN weather w ON a.city_name = w.city_name AND date_trunc('hour', timestamp_utc) = date_trunc('hour', weather_utc)
QUALIFY row_number() OVER (PARTITION BY air_id ORDER BY weather_utc DESC, weather_id DESC) = 1
