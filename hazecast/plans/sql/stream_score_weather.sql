SELECT weather_id, ds, city_name, temperature, windspeed,
       if(is_unique AND isfinite(temperature) AND isfinite(windspeed),
          intercept + b_temperature * temperature + b_windspeed * windspeed, NULL) AS prediction
FROM weather_once LEFT JOIN fits ON scope = 'all'
