SELECT row_id, ds, city_name, latitude, longitude, if(abs(value) <= 3.4e38, value, NULL)::FLOAT AS value, pm10,
       timestamp_utc,
       if(abs(temperature) <= 3.4e38, temperature, NULL)::FLOAT AS temperature,
       if(abs(windspeed) <= 3.4e38, windspeed, NULL)::FLOAT AS windspeed,
       utc AS weather_time,
       if(abs(prediction) <= 3.4e38, prediction, NULL)::FLOAT AS prediction,
       if(isfinite(latitude) AND isfinite(longitude), latitude, NULL) AS location_lat,
       if(isfinite(latitude) AND isfinite(longitude), longitude, NULL) AS location_lon
FROM archive LEFT JOIN times ON weather_time = text
