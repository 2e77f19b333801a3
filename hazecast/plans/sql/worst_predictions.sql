SELECT ds, (row_number() OVER (PARTITION BY ds ORDER BY abs(value - prediction) DESC, row_id))::INT AS place, row_id,
       city_name, value, prediction, value - prediction AS residual
FROM predicted
QUALIFY place <= 20
