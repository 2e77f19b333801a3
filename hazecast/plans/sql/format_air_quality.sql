SELECT ds, city_name, latitude, longitude, value, pm10, utc AS timestamp_utc
FROM payloads LEFT JOIN times ON time_text = text
WHERE feed = 'air'
