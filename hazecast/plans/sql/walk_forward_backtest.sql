SELECT ds, train_pairs, count(*) AS test_pairs, sqrt(avg(error * error)) AS rmse, avg(abs(error)) AS mae,
       avg(error) AS bias
FROM (SELECT ds, coalesce(pairs, 0) AS train_pairs,
             if(reliable, intercept + b_temperature * temperature + b_windspeed * windspeed - value, NULL) AS error
      FROM complete_pairs LEFT JOIN fits ON scope = 'week_before' AND name = ds::VARCHAR)
GROUP BY ds, train_pairs
