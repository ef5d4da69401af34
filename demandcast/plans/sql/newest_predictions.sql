-- The newest prediction per agency and day.
SELECT DISTINCT ON (agency_code, asof_date) *
FROM agency_predictions
ORDER BY predicted_at DESC, model_run_id DESC, predicted_requests_next_1day DESC NULLS LAST,
         model_id DESC
