SELECT site_id, name, coalesce(trim(name, ' ') = '', true) AS bad_name,
       NOT coalesce(abs(lat) <= 90 AND abs(lon) <= 180, false) AS bad_position,
       if(bad_name, 0, count(*) OVER same - 1) AS namesakes,
       if(bad_name, 0, count(*) OVER alike - count(*) OVER same) AS near_namesakes
FROM sites
WINDOW same AS (PARTITION BY name), alike AS (PARTITION BY lower(nfc_normalize(trim(name, ' '))))
