WITH days AS (
    SELECT city_name, timestamp_utc::DATE AS reading_date, avg(value) FILTER (isfinite(value)) AS mean_value,
           avg(pm10) FILTER (isfinite(pm10)) AS mean_pm10
    FROM air_once
    WHERE city_name IS NOT NULL AND timestamp_utc IS NOT NULL
    GROUP BY ALL
),
-- PM2.5 is given in tenths.
bands (category, low, high, fine_low, fine_high, coarse_low, coarse_high) AS (
    VALUES ('good', 0, 50, 0, 90, 0, 54),
           ('moderate', 51, 100, 91, 354, 55, 154),
           ('unhealthy for sensitive groups', 101, 150, 355, 554, 155, 254),
           ('unhealthy', 151, 200, 555, 1254, 255, 354),
           ('very unhealthy', 201, 300, 1255, 2254, 355, 424),
           ('hazardous', 301, 500, 2255, 3254, 425, 604)
),
indexed AS (
    SELECT days.*,
           round(f.low + (fine - f.fine_low) * (f.high - f.low) / (f.fine_high - f.fine_low)) AS fine_index,
           round(c.low + (coarse - c.coarse_low) * (c.high - c.low) / (c.coarse_high - c.coarse_low)) AS coarse_index,
           greatest(fine_index, coarse_index)::INT AS aqi
    FROM (SELECT *, least(greatest(floor(round(mean_value * 10, 6)), 0), 3254) AS fine,
                 least(greatest(floor(round(mean_pm10, 6)), 0), 604) AS coarse
          FROM days) days
    LEFT JOIN bands f ON mean_value IS NOT NULL AND fine BETWEEN f.fine_low AND f.fine_high
    LEFT JOIN bands c ON mean_pm10 IS NOT NULL AND coarse BETWEEN c.coarse_low AND c.coarse_high
)
SELECT city_name, reading_date, mean_value, mean_pm10, aqi, if(fine_index = aqi, 'pm2_5', 'pm10') AS leading_pollutant,
       category
FROM indexed JOIN bands ON aqi BETWEEN low AND high
