SELECT min(row_id) AS row_id, ds, city_name, value, prediction, count(*) AS copies
FROM archive
GROUP BY ds, city_name, latitude, longitude, value, pm10, timestamp_utc, temperature, windspeed, weather_time,
         prediction
