-- The error of every forecast whose day has come.
SELECT
    forecast.agency_code, asof_date + 1 AS target_date, model_id,
    predicted_requests_next_1day AS predicted_requests,
    count(created_on) AS actual_requests,
    predicted_requests - actual_requests AS error,
    abs(error) / nullif(actual_requests, 0) AS abs_pct_error
FROM newest_predictions AS forecast
LEFT JOIN dated_requests AS request
    ON request.agency_code = forecast.agency_code AND created_on = asof_date + 1
WHERE predicted_requests IS NOT NULL AND asof_date < (SELECT max(created_on) FROM dated_requests)
GROUP BY forecast.agency_code, asof_date, model_id, predicted_requests_next_1day
