-- The rows of the next-week model, labelled where all seven days are known.
SELECT agency_code, asof_date,
       if(asof_date + 7 IN (FROM log_dates), requests_next_7day, NULL) AS requests_next_7day
FROM agency_daily_metrics
