WITH ranked AS (
    SELECT ds, city_name, count(*) AS readings, avg(value) AS mean_value,
           row_number() OVER (PARTITION BY ds ORDER BY round(avg(value), 6) DESC, city_name) AS place
    FROM air_once
    WHERE city_name IS NOT NULL AND isfinite(value)
    GROUP BY ds, city_name
)
SELECT today.ds, today.place::INT AS place, today.city_name, today.readings, today.mean_value,
       before.place AS previous_place
FROM ranked today LEFT JOIN ranked before ON before.city_name = today.city_name AND before.ds = today.ds - 1
WHERE today.place <= 10
