SELECT ds, city_name, temperature, windspeed, time_text AS weather_time
FROM payloads
WHERE feed = 'weather'
