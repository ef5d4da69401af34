-- The rows of the busy-day classifier, with their labels in whole-number arithmetic.
SELECT agency_code, asof_date,
       2 * next_requests * count(*) OVER recent > 3 * sum(requests) OVER recent AS busy_tomorrow
FROM agency_days
WINDOW recent AS (PARTITION BY agency_code ORDER BY asof_date ROWS 27 PRECEDING)
