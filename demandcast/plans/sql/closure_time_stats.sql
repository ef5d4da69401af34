-- Closing times per agency group and month of opening.
SELECT
    agency_group_code, created_month AS asof_month, count(*) AS requests,
    count(*) FILTER (closed_date IS NULL) AS still_open,
    count(*) FILTER (closed_date < created_date) AS invalid,
    count(valid_hours) AS closed,
    avg(valid_hours) AS mean_hours,
    list(valid_hours ORDER BY valid_hours NULLS LAST)[(closed + 1) // 2] AS median_hours,
    list(valid_hours ORDER BY valid_hours NULLS LAST)[(9 * closed + 9) // 10] AS p90_hours,
    max(valid_hours) AS max_hours
FROM dated_requests
WHERE agency_group_code IS NOT NULL AND created_on IS NOT NULL
GROUP BY agency_group_code, created_month
