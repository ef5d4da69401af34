-- The full weeks of the four-week model, labelled where the next four are full too.
SELECT agency_code, asof_week,
       if(asof_week + 34 IN (FROM log_dates), requests_next_4week, NULL) AS requests_next_4week
FROM agency_weekly_metrics
WHERE request_days = 7
