SELECT weather_id, ds, city_name, temperature, windspeed,
       if(reliable, intercept + b_temperature * temperature + b_windspeed * windspeed, NULL) AS prediction
FROM weather_once w LEFT JOIN fits ON scope = 'day' AND name = ds::VARCHAR
WHERE city_name IS NOT NULL AND isfinite(temperature) AND isfinite(windspeed)
  AND NOT EXISTS (FROM air a WHERE a.ds = w.ds AND a.city_name = w.city_name AND isfinite(value))
