-- The newest predictions beside the actual requests and the baseline of today and tomorrow.
WITH paired AS (
    SELECT
        forecast.*,
        today.asof_date - dayofweek(today.asof_date)::INTEGER AS week_date,
        today.asof_date - day(today.asof_date)::INTEGER + 1 AS month_date,
        today.requests AS requests_today,
        today.weekday_mean AS baseline_today,
        lag(predicted_requests_next_1day) OVER scored AS predicted_requests_today,
        predicted_requests_next_1day AS predicted_requests_tomorrow,
        tomorrow.weekday_mean AS baseline_tomorrow,
        tomorrow.requests AS requests_tomorrow
    FROM newest_predictions AS forecast
    JOIN agency_days AS today USING (agency_code, asof_date)
    LEFT JOIN agency_days AS tomorrow
        ON tomorrow.agency_code = today.agency_code AND tomorrow.asof_date = today.asof_date + 1
    WINDOW scored AS (PARTITION BY today.agency_code ORDER BY today.asof_date)
)
SELECT
    *,
    predicted_requests_today - requests_today AS error_today,
    abs(error_today) AS abs_error_today,
    error_today / nullif(requests_today, 0) AS pct_error_today,
    abs(pct_error_today) AS abs_pct_error_today,
    predicted_requests_tomorrow - requests_tomorrow AS error_tomorrow,
    abs(error_tomorrow) AS abs_error_tomorrow,
    error_tomorrow / nullif(requests_tomorrow, 0) AS pct_error_tomorrow,
    abs(pct_error_tomorrow) AS abs_pct_error_tomorrow
FROM paired
