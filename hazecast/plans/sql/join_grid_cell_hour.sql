SELECT air_id, a.city_name, floor(a.latitude / 0.5)::INT AS lat_cell, floor(a.longitude / 0.5)::INT AS lon_cell,
       date_trunc('hour', timestamp_utc) AS hour_utc, value, count(*) AS weather_readings,
       avg(temperature) FILTER (isfinite(temperature)) AS mean_temperature,
       avg(windspeed) FILTER (isfinite(windspeed)) AS mean_windspeed,
       avg(precipitation) FILTER (isfinite(precipitation)) AS mean_precipitation
FROM air_once a
JOIN weather_once w
  ON floor(a.latitude / 0.5) = floor(w.latitude / 0.5) AND floor(a.longitude / 0.5) = floor(w.longitude / 0.5)
 AND date_trunc('hour', timestamp_utc) = date_trunc('hour', weather_utc)
WHERE a.placed AND w.placed
GROUP BY ALL
