WITH cells AS (
    FROM (VALUES ('pm2_5'), ('pm10')) p(pollutant), (VALUES ('temperature'), ('windspeed'), ('precipitation')) f(factor)
),
levels AS (
    SELECT pollutant, factor, if(pollutant = 'pm10', pm10, value) AS y,
           CASE factor WHEN 'temperature' THEN temperature WHEN 'windspeed' THEN windspeed ELSE precipitation END AS x
    FROM cells, pairs
    WHERE isfinite(x) AND isfinite(y)
),
ranked AS (
    SELECT *, (rank() OVER by_x + count(*) OVER by_x) / 2 AS x_rank,
           (rank() OVER by_y + count(*) OVER by_y) / 2 AS y_rank
    FROM levels
    WINDOW by_x AS (PARTITION BY pollutant, factor ORDER BY x), by_y AS (PARTITION BY pollutant, factor ORDER BY y)
)
SELECT pollutant, factor, count(x) AS pairs, if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS pearson,
       if(pearson IS NULL, NULL, corr(x_rank, y_rank)) AS spearman
FROM cells LEFT JOIN ranked USING (pollutant, factor)
GROUP BY pollutant, factor
