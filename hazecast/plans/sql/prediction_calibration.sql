SELECT decile::INT AS decile, count(*) AS row_count, min(prediction) AS min_prediction,
       max(prediction) AS max_prediction, avg(prediction) AS mean_prediction, avg(value) AS mean_value,
       median(value) AS median_value
FROM (SELECT *, 10 * (row_number() OVER (ORDER BY prediction, row_id) - 1) // count(*) OVER () + 1 AS decile
      FROM predicted)
GROUP BY ALL
