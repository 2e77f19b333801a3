SELECT ds, count(*) FILTER (kind = 'air') AS air_rows, count(*) FILTER (kind = 'weather') AS weather_rows,
       count(*) FILTER (kind = 'pair') AS joined_rows, count(*) FILTER (kind = 'complete') AS complete_rows,
       CASE WHEN complete_rows > 0 THEN 'train' WHEN joined_rows > 0 THEN 'fallback' ELSE 'empty' END AS outcome
FROM (SELECT ds, 'air' AS kind FROM air
      UNION ALL SELECT ds, 'weather' FROM weather
      UNION ALL SELECT ds, 'pair' FROM pairs
      UNION ALL SELECT ds, 'complete' FROM complete_pairs)
GROUP BY ds
