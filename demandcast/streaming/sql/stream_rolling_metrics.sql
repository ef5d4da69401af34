-- Each agency's gap-free series with its short rolling measures.
SELECT agency_code, asof_date, requests, requests_next_1day, requests_last_7day,
       avg_requests_last_7day, avg_requests_last_28day, stddev_requests_last_28day,
       avg_requests_prev_7day, requests_pop_7day
FROM agency_daily_metrics
