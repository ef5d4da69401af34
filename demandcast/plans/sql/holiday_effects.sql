-- Demand on each day of a holiday window against ordinary days in the weeks around it.
WITH days AS (
    SELECT * FROM agency_days JOIN holiday_calendar USING (asof_date)
),
expectations AS (
    SELECT agency_code, asof_date + apart AS asof_date, avg(requests) AS expected
    FROM (SELECT *, unnest([-28, -21, -14, -7, 7, 14, 21, 28]) AS apart FROM days)
    WHERE NOT has_days_since_holiday
    GROUP BY 1, 2
)
SELECT
    agency_code, holiday_name, days_since_holiday, count(*) AS occurrences,
    sum(days.requests)::BIGINT AS requests, sum(expected) AS expected_requests,
    sum(days.requests) / nullif(expected_requests, 0) AS demand_ratio
FROM days JOIN expectations USING (agency_code, asof_date)
WHERE has_days_since_holiday
GROUP BY agency_code, holiday_name, days_since_holiday
