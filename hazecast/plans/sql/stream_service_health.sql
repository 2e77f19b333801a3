SELECT feed, date_trunc('hour', make_timestamp(epoch_us(fetched_at))) AS hour_utc, count(*) AS answers,
       count(*) FILTER (reason = 'timeout') AS timeouts, count(*) FILTER (reason = 'bad_status') AS bad_statuses,
       count(*) FILTER (reason = 'bad_body') AS bad_bodies
FROM answers
GROUP BY feed, hour_utc
