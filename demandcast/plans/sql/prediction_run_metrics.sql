-- The regression metrics of every scoring run and model.
WITH pairs AS (
    SELECT *, next_requests - predicted_requests_next_1day AS e,
           ln(1 + next_requests) - ln(1 + greatest(predicted_requests_next_1day, 0)) AS log_e
    FROM (SELECT DISTINCT * FROM agency_predictions) JOIN agency_days USING (agency_code, asof_date)
)
SELECT
    model_run_id, model_id, max(predicted_at) AS predicted_at, count(*) AS row_count,
    avg(abs(e)) AS mean_absolute_error,
    avg(e * e) AS mean_squared_error,
    avg(log_e * log_e) AS mean_squared_log_error,
    median(abs(e)) AS median_absolute_error,
    1 - avg(e * e) / nullif(var_pop(next_requests), 0) AS r2_score,
    1 - var_pop(e) / nullif(var_pop(next_requests), 0) AS explained_variance
FROM pairs
WHERE e IS NOT NULL
GROUP BY model_run_id, model_id
