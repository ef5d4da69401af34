-- Each month's rows in the log, and the totals that the tables must therefore show.
WITH months AS (
    SELECT date_trunc('month', asof_date)::DATE AS asof_month_date FROM log_dates
    UNION
    SELECT created_month FROM dated_requests
)
SELECT
    asof_month_date,
    count(present) AS log_rows,
    count(present) FILTER (agency IS NULL) AS no_agency,
    count(agency) FILTER (complaint_type IS NULL) AS no_type,
    count(created_on) AS city_requests,
    count(created_on) FILTER (agency IS NOT NULL) AS agency_requests,
    count(created_on) FILTER (complaint_type_normalized IS NOT NULL) AS complaint_requests,
    agency_requests AS mart_requests
FROM months
LEFT JOIN (SELECT *, true AS present FROM dated_requests)
    ON created_month IS NOT DISTINCT FROM asof_month_date
GROUP BY asof_month_date
