WITH names AS (
    SELECT ds, city_name, feed, count(*) AS lost_rows, lower(nfc_normalize(trim(city_name, ' '))) AS spelling
    FROM (SELECT ds, city_name, 'air' AS feed FROM raw_air UNION ALL SELECT ds, city_name, 'weather' FROM raw_weather)
    WHERE city_name IS NOT NULL
    GROUP BY ds, city_name, feed
)
SELECT ds, city_name, if(feed = 'air', 'weather', 'air') AS missing_feed, lost_rows,
       EXISTS (FROM names o WHERE o.ds = n.ds AND o.feed <> n.feed AND o.spelling = n.spelling) AS spelling_match
FROM names n
WHERE NOT EXISTS (FROM names o WHERE o.ds = n.ds AND o.feed <> n.feed AND o.city_name = n.city_name)
