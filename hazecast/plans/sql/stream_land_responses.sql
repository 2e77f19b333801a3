SELECT response_id, ds, feed, answers.site_id, name AS city_name,
       if(sites.site_id IS NULL, 'unlisted', coalesce(reason, 'landed')) AS outcome
FROM answers LEFT JOIN sites ON sites.site_id = answers.site_id
