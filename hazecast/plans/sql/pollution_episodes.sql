WITH polluted AS (
    SELECT city_name, ds, max(value) AS peak, ds - (row_number() OVER (PARTITION BY city_name ORDER BY ds))::INT AS spell
    FROM air
    WHERE city_name IS NOT NULL AND isfinite(value) AND value > 35
    GROUP BY city_name, ds
),
spells AS (
    SELECT city_name, min(ds) AS first_ds, max(ds) AS last_ds, count(*)::INT AS episode_days, max(peak) AS peak_value,
           first(ds ORDER BY peak DESC, ds) AS peak_ds
    FROM polluted
    GROUP BY city_name, spell
    HAVING count(*) >= 2
)
SELECT *, (SELECT avg(windspeed) FROM weather_once w
           WHERE w.city_name = spells.city_name AND ds BETWEEN first_ds AND last_ds AND isfinite(windspeed))
              AS mean_windspeed
FROM spells
