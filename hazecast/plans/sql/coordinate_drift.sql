SELECT city_name, latitude, longitude, readings, site_id,
       if(site_id IS NULL, NULL, round(2 * 6371000 * asin(sqrt(least(1,
           pow(sin(radians(lat - latitude) / 2), 2)
           + cos(radians(latitude)) * cos(radians(lat)) * pow(sin(radians(lon - longitude) / 2), 2)))))::INT)
           AS distance_m
FROM (SELECT city_name, latitude, longitude, count(*) AS readings
      FROM air_once
      WHERE placed AND city_name IS NOT NULL
      GROUP BY ALL)
LEFT JOIN (SELECT * FROM sites WHERE abs(lat) <= 90 AND abs(lon) <= 180) ON name = city_name
QUALIFY row_number() OVER (PARTITION BY city_name, latitude, longitude ORDER BY distance_m, site_id) = 1
