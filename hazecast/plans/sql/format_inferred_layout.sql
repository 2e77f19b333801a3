SELECT path, item_index, ds, flattened, city_name,
       if(flattened, value, TRY_CAST(json_extract(item, '$.value')::VARCHAR AS DOUBLE)) AS value,
       if(flattened, pm10, TRY_CAST(json_extract(item, '$.pm10')::VARCHAR AS DOUBLE)) AS pm10
FROM (SELECT *, bool_or(json_exists(item, '$.current')) OVER (PARTITION BY path) AS flattened
      FROM payloads
      WHERE feed = 'air')
