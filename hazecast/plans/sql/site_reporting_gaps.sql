WITH calendar AS (SELECT unnest(generate_series(min(ds), max(ds), INTERVAL 1 DAY))::DATE AS ds FROM raw_air),
missing AS (
    SELECT name AS city_name, ds FROM sites, calendar WHERE name IS NOT NULL
    EXCEPT SELECT city_name, ds FROM raw_air
)
SELECT city_name, min(ds) AS gap_start, max(ds) AS gap_end, count(*)::INT AS gap_days
FROM (SELECT *, ds - (row_number() OVER (PARTITION BY city_name ORDER BY ds))::INT AS gap FROM missing)
GROUP BY city_name, gap
