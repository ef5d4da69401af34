-- Yearly requests per thousand residents of each ZIP code, and its busiest agency.
SELECT
    zip_code, asof_year, count(*) AS requests, population,
    if(population > 0, 1000 * requests / population, NULL) AS requests_per_1000,
    first(agency_code ORDER BY agency_rows DESC, agency_code) AS top_agency_code
FROM (
    SELECT *, year(created_on) AS asof_year,
           count(agency_code) OVER (PARTITION BY zip_code, asof_year, agency_code) AS agency_rows
    FROM located_requests
    WHERE created_on IS NOT NULL
)
GROUP BY zip_code, asof_year, population
