-- The addresses behind at least a five-hundredth of a year's located requests.
SELECT year(created_on) AS asof_year, incident_address, count(*) AS estimated_requests,
       (sum(count(*)) OVER (PARTITION BY asof_year))::BIGINT AS year_requests
FROM dated_requests
WHERE created_on IS NOT NULL AND incident_address <> ''
GROUP BY asof_year, incident_address
QUALIFY 500 * estimated_requests >= year_requests
