SELECT ds, feed, site_id, name AS city_name, if(attempts IS NULL, 'not_polled', reason) AS reason, status,
       coalesce(attempts, 0) AS attempts
FROM (SELECT *, unnest(['air', 'weather']) AS feed FROM sites, (SELECT DISTINCT ds FROM feed_responses))
LEFT JOIN (SELECT * FROM answers WHERE is_latest) latest USING (ds, feed, site_id)
WHERE latest.attempts IS NULL OR latest.reason IS NOT NULL
