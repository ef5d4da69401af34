-- Agency forecasts summed per week, and the share of the city's demand that they cover.
SELECT
    week_date, count(DISTINCT agency_code) AS agencies, count(*) AS scored_days,
    sum(predicted_requests_tomorrow) AS predicted_requests,
    sum(requests_tomorrow)::BIGINT AS actual_requests,
    sum(baseline_tomorrow) AS baseline_requests,
    (predicted_requests - actual_requests) / nullif(actual_requests, 0) AS pct_error,
    city_requests,
    actual_requests / nullif(city_requests, 0) AS coverage
FROM agency_daily_forecast
JOIN (
    SELECT asof_date - dayofweek(asof_date)::INTEGER AS week_date,
           sum(next_requests)::BIGINT AS city_requests
    FROM agency_days
    GROUP BY 1
) USING (week_date)
WHERE error_tomorrow IS NOT NULL
GROUP BY week_date, city_requests
