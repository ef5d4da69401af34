-- The most recently loaded row of each request.
SELECT DISTINCT ON (unique_key)
    unique_key, created_date, closed_date, agency, complaint_type, loaded_at,
    count(*) OVER request AS log_rows, count(DISTINCT agency) OVER request AS agencies
FROM service_requests
WHERE unique_key IS NOT NULL
WINDOW request AS (PARTITION BY unique_key)
ORDER BY loaded_at DESC NULLS LAST, closed_date DESC NULLS LAST, created_date DESC NULLS LAST,
         agency DESC NULLS LAST, complaint_type DESC NULLS LAST
