SELECT *
FROM (SELECT row_id,
             unnest([
                 if(isfinite(latitude) AND isfinite(longitude) AND (abs(latitude) > 90 OR abs(longitude) > 180),
                    'location', NULL),
                 if(weather_time IS NOT NULL AND utc IS NULL, 'weather_time', NULL),
                 if(abs(value) > 3.4e38, 'value', NULL),
                 if(abs(prediction) > 3.4e38, 'prediction', NULL),
                 if(abs(temperature) > 3.4e38, 'temperature', NULL),
                 if(abs(windspeed) > 3.4e38, 'windspeed', NULL)
             ]) AS field_name,
             ds, city_name
      FROM archive LEFT JOIN times ON weather_time = text)
WHERE field_name IS NOT NULL
