-- Each agency forecast split over its complaint types by their last 28 days.
SELECT
    agency_code, complaint_type_normalized, asof_date,
    requests_last_28day / sum(requests_last_28day) OVER (PARTITION BY agency_code, asof_date)
        AS share,
    share * predicted_requests_tomorrow AS allocated_requests,
    requests_next_1day AS requests_tomorrow
FROM agency_daily_forecast JOIN complaint_daily_metrics USING (agency_code, asof_date)
WHERE predicted_requests_tomorrow IS NOT NULL AND requests_last_28day > 0
