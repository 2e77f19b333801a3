WITH forecast AS (
    SELECT city_name, utc - to_seconds(coalesce(utc_offset_seconds, 0)) AS valid_utc,
           epoch_us(valid_utc) - epoch_us(fetched_at) AS lead_us,
           unnest(['temperature', 'windspeed', 'precipitation']) AS factor,
           unnest([hourly.temperature[place], hourly.windspeed[place], hourly.precipitation[place]]) AS expected
    FROM (SELECT *, generate_subscripts(hourly.time, 1) AS place
          FROM (SELECT DISTINCT ON (forecast_id) * FROM raw_forecasts))
    JOIN times ON hourly.time[place] = text AND length(text) = 16
),
observed AS (
    SELECT city_name, date_trunc('hour', weather_utc) AS hour_utc, factor, avg(level) AS measured
    FROM (UNPIVOT weather_once ON temperature, windspeed, precipitation INTO NAME factor VALUE level)
    WHERE isfinite(level)
    GROUP BY ALL
)
SELECT factor, (lead_us // (6 * 3600000000) * 6)::INT AS lead_hours_from, count(*) AS forecast_hours,
       avg(expected - measured) AS bias, avg(abs(expected - measured)) AS mae,
       sqrt(avg((expected - measured) ** 2)) AS rmse
FROM forecast JOIN observed USING (city_name, factor)
WHERE date_trunc('hour', valid_utc) = hour_utc AND lead_us >= 0 AND isfinite(expected)
GROUP BY factor, lead_hours_from
