SELECT name AS city_name, pairs, if(reliable, intercept, NULL) AS intercept,
       if(reliable, b_temperature, NULL) AS b_temperature, if(reliable, b_windspeed, NULL) AS b_windspeed,
       if(reliable, rmse, NULL) AS rmse
FROM fits
WHERE scope = 'city'
