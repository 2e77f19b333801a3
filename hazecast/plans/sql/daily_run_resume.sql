WITH landed AS (
    SELECT ds, feed, name,
           list_bool_and([TRY_CAST(json_extract(body, path)::VARCHAR AS DOUBLE) IS NOT NULL
                          FOR path IN if(feed = 'air', ['$.current.pm2_5'],
                                         ['$.current_weather.temperature', '$.current_weather.windspeed'])]) AS complete
    FROM answers JOIN sites USING (site_id)
    WHERE is_latest AND reason IS NULL
),
raw AS (
    SELECT ds, count(*) FILTER (feed = 'air') AS air_rows, count(*) FILTER (feed = 'weather') AS weather_rows
    FROM landed
    GROUP BY ds
),
combined AS (
    SELECT ds, coalesce(nullif(count(*) FILTER (a.complete AND w.complete), 0), count(*)) AS kept
    FROM landed a JOIN landed w USING (ds, name)
    WHERE a.feed = 'air' AND w.feed = 'weather'
    GROUP BY ds
)
SELECT ds, coalesce(air_rows, 0) AS raw_air_rows, coalesce(weather_rows, 0) AS raw_weather_rows,
       raw_air_rows + raw_weather_rows AS formatted_rows, coalesce(kept, 0) AS combined_rows,
       combined_rows AS documents
FROM (SELECT DISTINCT ds FROM feed_responses) LEFT JOIN raw USING (ds) LEFT JOIN combined USING (ds)
