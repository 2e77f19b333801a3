SELECT zoom, floor(latitude / size)::INT AS lat_cell, floor(longitude / size)::INT AS lon_cell, count(*) AS readings,
       count(DISTINCT city_name) AS cities, avg(value) AS mean_value, max(value) AS max_value
FROM (SELECT *, unnest([0, 1, 2, 3]) AS zoom, unnest([16, 4, 1, 0.25]) AS size
      FROM air_once
      WHERE placed AND isfinite(value))
GROUP BY ALL
