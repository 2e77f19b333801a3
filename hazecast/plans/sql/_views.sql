WITH RECURSIVE
-- Every lake file with the parts of its path; `ds` is null unless the path keeps the convention.
lake_files AS (
    SELECT path, content, part.layer, part.data_group, part.entity,
           CASE WHEN part.day NOT LIKE '0000%' THEN TRY_CAST(part.day AS DATE) END AS ds
    FROM (SELECT *, regexp_extract(path, '^data/([^/]+)/([^/]+)/([^/]+)/(?:ds=)?(\d{4}-\d\d-\d\d)/[^/]+\.json$',
                                   ['layer', 'data_group', 'entity', 'day']) AS part
          FROM raw_files)
),
feed_files AS (
    SELECT path, ds, if(entity = 'air', 'air', 'weather') AS feed,
           CASE WHEN json_type(TRY_CAST(content AS JSON)) = 'ARRAY' THEN json_extract(content, '$[*]') END AS items
    FROM lake_files
    WHERE ds IS NOT NULL AND layer = 'raw' AND data_group || '/' || entity IN ('environment/air', 'weather/meteo')
),
items AS (
    SELECT *, json_extract(item, if(feed = 'air', '$.current', '$.current_weather')) AS block
    FROM (SELECT path, ds, feed, generate_subscripts(items, 1)::INT - 1 AS item_index, unnest(items) AS item
          FROM feed_files)
),
-- A JSON value's own text casts to a number only if it is an unquoted one.
payloads AS (
    SELECT *,
           if(json_type(item, '$.city_name') = 'VARCHAR', item ->> '$.city_name', NULL) AS city_name,
           if(json_type(block, '$.time') = 'VARCHAR', block ->> '$.time', NULL) AS time_text,
           TRY_CAST(json_extract(item, '$.latitude')::VARCHAR AS DOUBLE) AS latitude,
           TRY_CAST(json_extract(item, '$.longitude')::VARCHAR AS DOUBLE) AS longitude,
           TRY_CAST(json_extract(block, '$.pm2_5')::VARCHAR AS DOUBLE) AS value,
           TRY_CAST(json_extract(block, '$.pm10')::VARCHAR AS DOUBLE) AS pm10,
           TRY_CAST(json_extract(block, '$.temperature')::VARCHAR AS DOUBLE) AS temperature,
           TRY_CAST(json_extract(block, '$.windspeed')::VARCHAR AS DOUBLE) AS windspeed
    FROM items
    WHERE json_type(item) = 'OBJECT'
),
-- Every readable time text of the tables, with its UTC time.
times AS (
    SELECT text,
           TRY_CAST(part.day || ' ' || part.clock || if(part.seconds = '', ':00', left(part.seconds, 10)) AS TIMESTAMP)
               - to_minutes(if(part.sign = '-', -1, 1) * (('0' || part.hours)::INT * 60 + ('0' || part.minutes)::INT))
               AS utc
    FROM (SELECT text,
                 regexp_extract(text, '^(\d{4}-\d\d-\d\d)T((?:[01]\d|2[0-3]):[0-5]\d)(:[0-5]\d(?:\.\d+)?)?'
                                      || '(?:Z|([+-])(\d\d):([0-5]\d))?$',
                                ['day', 'clock', 'seconds', 'sign', 'hours', 'minutes']) AS part
          FROM (SELECT current.time AS text FROM raw_air
                UNION SELECT current_weather.time FROM raw_weather
                UNION SELECT unnest(hourly.time) FROM raw_forecasts
                UNION SELECT weather_time FROM scored_archive
                UNION SELECT time_text FROM payloads))
    WHERE part.day >= '0001' AND part.hours || part.minutes <= '1800'
),
answers AS (
    SELECT *,
           CASE WHEN status IS NULL THEN 'timeout'
                WHEN status <> 200 THEN 'bad_status'
                WHEN json_type(TRY_CAST(body AS JSON)) IS DISTINCT FROM 'OBJECT' THEN 'bad_body' END AS reason,
           count(*) OVER poll AS attempts,
           row_number() OVER (poll ORDER BY fetched_at DESC, response_id DESC) = 1 AS is_latest
    FROM feed_responses
    WINDOW poll AS (PARTITION BY ds, feed, site_id)
),
air AS (
    SELECT air_id, ds, make_timestamp(epoch_us(fetched_at)) AS fetched_at, city_name, latitude, longitude,
           current.pm2_5 AS value, current.pm10 AS pm10, current.time AS time_text, utc AS timestamp_utc,
           coalesce(abs(latitude) <= 90 AND abs(longitude) <= 180, false) AS placed
    FROM raw_air LEFT JOIN times ON current.time = text
),
weather AS (
    SELECT weather_id, ds, city_name, latitude, longitude, current_weather.temperature AS temperature,
           current_weather.windspeed AS windspeed, current_weather.precipitation AS precipitation,
           current_weather.time AS weather_time, utc AS weather_utc,
           coalesce(abs(latitude) <= 90 AND abs(longitude) <= 180, false) AS placed
    FROM raw_weather LEFT JOIN times ON current_weather.time = text
),
air_once AS (SELECT DISTINCT ON (air_id) * FROM air),
weather_once AS (SELECT DISTINCT ON (weather_id) * FROM weather),
pairs AS (
    SELECT air.*, weather_id, temperature, windspeed, precipitation, weather_time
    FROM air JOIN weather USING (ds, city_name)
),
complete_pairs AS (SELECT * FROM pairs WHERE isfinite(value) AND isfinite(temperature) AND isfinite(windspeed)),
-- Least squares of PM2.5 on temperature and wind: overall, per day, per city and per week before a day.
fits AS (
    SELECT scope, name, count(*) AS pairs,
           var_pop(temperature) AS tt, var_pop(windspeed) AS ww, covar_pop(temperature, windspeed) AS tw,
           covar_pop(temperature, value) AS ty, covar_pop(windspeed, value) AS wy,
           min(temperature) < max(temperature) AS t_varies, min(windspeed) < max(windspeed) AS w_varies,
           if(t_varies AND w_varies, 1 - tw * tw / (tt * ww), 0) AS independence,
           independence > 1e-12 AS is_unique,
           count(*) >= 10 AND independence >= 1e-6 AS reliable,
           CASE WHEN is_unique THEN (ty * ww - wy * tw) / (tt * ww - tw * tw)
                WHEN t_varies THEN ty / tt ELSE 0 END AS b_temperature,
           CASE WHEN is_unique THEN (wy * tt - ty * tw) / (tt * ww - tw * tw)
                WHEN w_varies AND NOT t_varies THEN wy / ww ELSE 0 END AS b_windspeed,
           avg(value) - b_temperature * avg(temperature) - b_windspeed * avg(windspeed) AS intercept,
           sqrt(greatest(var_pop(value) - b_temperature * ty - b_windspeed * wy, 0)) AS rmse
    FROM (SELECT 'all' AS scope, 'all' AS name, * FROM complete_pairs
          UNION ALL SELECT 'day', ds::VARCHAR, * FROM complete_pairs
          UNION ALL SELECT 'city', city_name, * FROM complete_pairs
          UNION ALL SELECT 'week_before', (ds + unnest([1, 2, 3, 4, 5, 6, 7]))::VARCHAR, * FROM complete_pairs)
    GROUP BY scope, name
),
archive AS (
    SELECT * REPLACE (make_timestamp(epoch_us(written_at)) AS written_at,
                      make_timestamp(epoch_us(timestamp_utc)) AS timestamp_utc)
    FROM scored_archive
),
predicted AS (
    SELECT * FROM archive
    WHERE isfinite(value) AND isfinite(temperature) AND isfinite(windspeed) AND isfinite(prediction)
)
