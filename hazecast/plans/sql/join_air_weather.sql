SELECT ds, city_name, air_id, weather_id, latitude, longitude, value, pm10, timestamp_utc, temperature, windspeed,
       weather_time
FROM pairs
