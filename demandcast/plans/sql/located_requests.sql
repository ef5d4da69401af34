-- The cleaned requests with the census row of their ZIP code, where there is one.
SELECT *
FROM dated_requests
LEFT JOIN zip_census ON zip_code = if(
    regexp_full_match(incident_zip, ' *[0-9]{5}(-[0-9]{4})? *'), trim(incident_zip, ' ')[:5], NULL
)
