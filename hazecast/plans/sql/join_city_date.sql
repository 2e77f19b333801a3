SELECT city_name, reading_date, air_readings, weather_readings, mean_value, mean_pm10, mean_temperature,
       mean_windspeed, mean_precipitation
FROM (SELECT city_name, timestamp_utc::DATE AS reading_date, count(*) AS air_readings,
             avg(value) FILTER (isfinite(value)) AS mean_value, avg(pm10) FILTER (isfinite(pm10)) AS mean_pm10
      FROM air_once
      GROUP BY ALL)
JOIN (SELECT city_name, weather_utc::DATE AS reading_date, count(*) AS weather_readings,
             avg(temperature) FILTER (isfinite(temperature)) AS mean_temperature,
             avg(windspeed) FILTER (isfinite(windspeed)) AS mean_windspeed,
             avg(precipitation) FILTER (isfinite(precipitation)) AS mean_precipitation
      FROM weather_once
      GROUP BY ALL) USING (city_name, reading_date)
