-- Each agency's days, with the week and the month that each belongs to.
SELECT
    agency_code, asof_date, holiday_name, requests,
    asof_date - dayofweek(asof_date)::INTEGER AS week,
    asof_date - day(asof_date)::INTEGER + 1 AS month
FROM agency_days JOIN holiday_calendar USING (asof_date)
