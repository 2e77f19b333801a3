SELECT air_id, weather_id, city_name, timestamp_utc, weather_utc, value, temperature, windspeed
FROM air_once JOIN weather_once USING (city_name)
WHERE weather_utc BETWEEN timestamp_utc - INTERVAL 1 HOUR AND timestamp_utc + INTERVAL 1 HOUR
