-- Next-day accuracy per agency and month.
SELECT
    agency_code, month_date, count(*) AS scored_days,
    sum(requests_tomorrow)::BIGINT AS actual_requests,
    sum(predicted_requests_tomorrow) AS predicted_requests,
    avg(error_tomorrow) AS bias,
    avg(abs_error_tomorrow) AS mae,
    sqrt(avg(error_tomorrow ** 2)) AS rmse,
    avg(abs_pct_error_tomorrow) AS mape,
    sum(abs_error_tomorrow) / nullif(actual_requests, 0) AS wape
FROM agency_daily_forecast
WHERE error_tomorrow IS NOT NULL
GROUP BY agency_code, month_date
