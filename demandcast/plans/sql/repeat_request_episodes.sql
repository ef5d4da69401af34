-- Runs of reports of one complaint at one address, each under 24 hours after the one before.
WITH reports AS (
    SELECT *, (agency_code, complaint_type_normalized, incident_address) AS place,
           created_utc >= lag(created_utc) OVER (PARTITION BY place ORDER BY created_utc)
               + INTERVAL 24 HOUR AS after_pause
    FROM dated_requests
    WHERE created_on IS NOT NULL AND complaint_type_normalized IS NOT NULL
        AND incident_address <> ''
),
numbered AS (
    SELECT *,
           count(*) FILTER (after_pause) OVER (PARTITION BY place ORDER BY created_utc) AS episode
    FROM reports
)
SELECT agency_code, complaint_type_normalized, incident_address,
       min(created_date) AS started_at, max(created_date) AS ended_at,
       count(*) AS log_rows, count(DISTINCT unique_key) AS distinct_requests
FROM numbered
GROUP BY agency_code, complaint_type_normalized, incident_address, episode
