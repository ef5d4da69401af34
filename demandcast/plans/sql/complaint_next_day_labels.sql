-- The rows of the complaint types' next-day model, with their labels.
SELECT agency_code, complaint_type_normalized, asof_date, requests_next_1day
FROM complaint_daily_metrics
WHERE complaint_type_normalized IS NOT NULL
