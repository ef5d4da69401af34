-- The rows of the agencies' next-day models, with their labels.
SELECT agency_code, asof_date, next_requests AS requests_next_1day FROM agency_days
