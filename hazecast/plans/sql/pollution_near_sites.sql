SELECT site_id, name, count(value) AS readings, avg(value) AS mean_value, max(value) AS max_value
FROM (SELECT * FROM sites WHERE abs(lat) <= 90 AND abs(lon) <= 180)
LEFT JOIN (SELECT * FROM air_once WHERE placed AND isfinite(value))
  ON round(2 * 6371000 * asin(sqrt(least(1,
         pow(sin(radians(lat - latitude) / 2), 2)
         + cos(radians(latitude)) * cos(radians(lat)) * pow(sin(radians(lon - longitude) / 2), 2)))))::INT <= 25000
GROUP BY site_id, name
