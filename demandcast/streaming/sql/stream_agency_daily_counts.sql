-- Requests and complaint types of each agency on the days that have any.
SELECT agency_code, asof_date, requests, complaint_types
FROM daily_series
WHERE grain = 'agency' AND requests > 0
