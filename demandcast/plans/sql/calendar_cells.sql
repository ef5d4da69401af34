-- The days and requests to which each agency's calendar factors are fitted.
SELECT agency_code, asof_year, asof_month, asof_dayofweek, is_holiday,
       count(*) AS days, sum(requests)::BIGINT AS requests
FROM agency_days JOIN holiday_calendar USING (asof_date)
GROUP BY ALL
