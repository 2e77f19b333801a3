SELECT forecast_id, place::INT - 1 AS item_index, ds, city_name,
       if(length(text) = 16, utc - to_seconds(coalesce(utc_offset_seconds, 0)), NULL) AS valid_utc,
       hourly.temperature[place] AS temperature, hourly.windspeed[place] AS windspeed,
       hourly.precipitation[place] AS precipitation
FROM (SELECT *, generate_subscripts(hourly.time, 1) AS place
      FROM (SELECT DISTINCT ON (forecast_id) * FROM raw_forecasts))
LEFT JOIN times ON hourly.time[place] = text
