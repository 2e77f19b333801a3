WITH readings AS (SELECT * FROM air_once WHERE city_name IS NOT NULL AND isfinite(value)),
days AS (SELECT city_name, ds, avg(value) AS day_mean FROM readings GROUP BY ALL)
SELECT air_id, r.ds, r.city_name, value, avg(day_mean) AS usual_value
FROM readings r JOIN days d ON d.city_name = r.city_name AND d.ds BETWEEN r.ds - 7 AND r.ds - 1
WHERE value > 35
GROUP BY air_id, r.ds, r.city_name, value
HAVING count(*) >= 3 AND value > round(3 * avg(day_mean), 6)
