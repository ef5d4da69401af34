-- The real requests of the seven days after each Saturday from 2021 on.
SELECT agency_code, asof_date - horizon::INTEGER AS origin_date, horizon, asof_date AS target_date,
       requests AS actual_requests
FROM (SELECT *, dayofweek(asof_date) + 1 AS horizon FROM agency_days)
WHERE year(origin_date) >= 2021 AND origin_date + 7 IN (FROM log_dates)
