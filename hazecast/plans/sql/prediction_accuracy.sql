SELECT scope, group_name, count(*) AS row_count, sqrt(avg(error * error)) AS rmse, avg(abs(error)) AS mae,
       avg(error) AS bias, if(min(value) < max(value), 1 - avg(error * error) / var_pop(value), NULL) AS r2
FROM (SELECT unnest(['all', 'day', 'city']) AS scope, unnest(['all', ds::VARCHAR, city_name]) AS group_name, value,
             prediction - value AS error
      FROM predicted)
GROUP BY scope, group_name
