WITH nearest AS (
    SELECT air_id, weather_id, temperature, windspeed,
           round(2 * 6371000 * asin(sqrt(least(1,
               pow(sin(radians(lat - a.latitude) / 2), 2)
               + cos(radians(a.latitude)) * cos(radians(lat)) * pow(sin(radians(lon - a.longitude) / 2), 2)))))::INT
               AS distance_m
    FROM (SELECT * FROM air_once WHERE placed) a
    JOIN (SELECT *, latitude AS lat, longitude AS lon FROM weather_once WHERE placed) USING (ds)
    WHERE distance_m <= 50000
    QUALIFY row_number() OVER (PARTITION BY air_id ORDER BY distance_m, weather_id DESC) = 1
)
SELECT air_id, ds, city_name, value, weather_id, distance_m, temperature, windspeed
FROM air_once LEFT JOIN nearest USING (air_id)
WHERE placed
