-- Every date from the first request to the last.
SELECT unnest(generate_series(min(created_on), max(created_on), INTERVAL 1 DAY))::DATE AS asof_date
FROM dated_requests
