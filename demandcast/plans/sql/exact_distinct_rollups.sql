-- The true distinct counts that the sketches estimate.
SELECT agency_code, grain, period_start, count(*) AS log_rows,
       count(DISTINCT unique_key) AS distinct_requests,
       count(DISTINCT incident_address) AS distinct_addresses
FROM (
    SELECT *, unnest(['week', 'month', 'year']) AS grain,
           unnest([created_on - dayofweek(created_on)::INTEGER, created_month,
                   make_date(year(created_on), 1, 1)]) AS period_start
    FROM dated_requests
    WHERE agency_code IS NOT NULL AND created_on IS NOT NULL
)
GROUP BY agency_code, grain, period_start
