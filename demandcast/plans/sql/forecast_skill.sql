-- Each agency's forecast error beside those of two baselines known at forecast time.
SELECT
    forecast.agency_code, count(*) AS scored_days,
    avg(abs_error_tomorrow) AS model_mae,
    avg(abs(earlier.weekday_mean - requests_tomorrow)) AS baseline_mae,
    avg(abs(requests_today - requests_tomorrow)) AS naive_mae,
    1 - model_mae / nullif(baseline_mae, 0) AS skill
FROM agency_daily_forecast AS forecast
JOIN agency_days AS earlier
    ON earlier.agency_code = forecast.agency_code AND earlier.asof_date = forecast.asof_date - 6
WHERE error_tomorrow IS NOT NULL
GROUP BY forecast.agency_code
