SELECT ds, city_name, air_id, weather_id, value, temperature, windspeed,
       coalesce(intercept + b_temperature * temperature + b_windspeed * windspeed, 0) AS prediction
FROM pairs LEFT JOIN fits ON scope = 'day' AND name = ds::VARCHAR
WHERE scope IS NULL OR (isfinite(value) AND isfinite(temperature) AND isfinite(windspeed))
