SELECT city_name, count(*) AS readings, avg(value) AS mean_value, max(value) AS max_value,
       avg(pm10) FILTER (isfinite(pm10)) AS mean_pm10,
       last(value ORDER BY place) AS latest_value, last(timestamp_utc ORDER BY place) AS latest_utc,
       last(latitude ORDER BY place) FILTER (placed) AS location_lat,
       last(longitude ORDER BY place) FILTER (placed) AS location_lon
FROM (SELECT *, row_number() OVER (ORDER BY timestamp_utc NULLS FIRST, row_id) AS place,
             abs(latitude) <= 90 AND abs(longitude) <= 180 AS placed
      FROM archive
      WHERE isfinite(value))
GROUP BY city_name
