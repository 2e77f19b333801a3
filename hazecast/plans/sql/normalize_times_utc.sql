SELECT *, (time_utc::DATE - ds)::INT AS days_from_run
FROM (SELECT 'air' AS feed, air_id AS reading_id, ds, time_text, timestamp_utc AS time_utc FROM air_once
      UNION ALL SELECT 'weather', weather_id, ds, weather_time, weather_utc FROM weather_once)
