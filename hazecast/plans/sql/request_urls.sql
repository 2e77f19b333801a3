-- An exponent is written out through a decimal, which covers magnitudes from 1e-13 to 1e8.
WITH spelled AS (
    SELECT site_id, name,
           [if(x = 0, '0.0', regexp_replace(x::VARCHAR::DECIMAL(38, 30)::VARCHAR, '(\.\d+?)0*$', '\1'))
            FOR x IN [lat, lon]] AS place
    FROM sites
    WHERE isfinite(lat) AND isfinite(lon)
)
SELECT site_id, unnest(['air', 'weather']) AS feed, name AS city_name,
       unnest(['https://air.example/v1/air-quality', 'https://weather.example/v1/forecast'])
           || '?latitude=' || place[1] || '&longitude=' || place[2]
           || unnest(['&current=pm10,pm2_5', '&current_weather=true']) AS url
FROM spelled
