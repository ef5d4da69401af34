-- An 80% band around each forecast, from the errors of the 90 days before it.
WITH histories AS (
    SELECT *, ARRAY(
        SELECT error_tomorrow
        FROM agency_daily_forecast AS earlier
        WHERE earlier.agency_code = forecast.agency_code AND error_tomorrow IS NOT NULL
            AND forecast.asof_date - earlier.asof_date BETWEEN 1 AND 90
        ORDER BY error_tomorrow
    ) AS errors
    FROM agency_daily_forecast AS forecast
    WHERE predicted_requests_tomorrow IS NOT NULL
)
SELECT
    agency_code, asof_date, predicted_requests_tomorrow, requests_tomorrow,
    len(errors) AS history_days,
    CASE WHEN history_days >= 14
        THEN greatest(predicted_requests_tomorrow - errors[(9 * history_days + 9) // 10], 0)
    END AS lower_bound,
    CASE WHEN history_days >= 14
        THEN greatest(predicted_requests_tomorrow - errors[(history_days + 9) // 10], 0)
    END AS upper_bound
FROM histories
