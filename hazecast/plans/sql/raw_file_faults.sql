WITH judged AS (
    SELECT path, -1 AS item_index, feed, ds,
           CASE WHEN items IS NULL THEN 'unreadable' WHEN len(items) = 0 THEN 'empty' END AS fault
    FROM feed_files
    UNION ALL
    SELECT path, item_index, feed, ds, 'not_object' FROM items WHERE json_type(item) IS DISTINCT FROM 'OBJECT'
    UNION ALL
    SELECT path, item_index, feed, ds,
           CASE WHEN city_name IS NULL THEN 'no_city'
                WHEN json_type(block) IS DISTINCT FROM 'OBJECT' THEN 'no_block'
                WHEN list_has_any([json_type(block, name)
                                   FOR name IN if(feed = 'air', ['pm2_5', 'pm10'], ['temperature', 'windspeed'])],
                                  ['VARCHAR', 'BOOLEAN', 'ARRAY', 'OBJECT']) THEN 'bad_measure'
                WHEN utc IS NULL THEN 'bad_time' END
    FROM payloads LEFT JOIN times ON time_text = text
)
SELECT * FROM judged WHERE fault IS NOT NULL
