-- The raw spellings behind each complaint slug.
SELECT
    agency_code, complaint_type_normalized, count(*) AS requests,
    count(DISTINCT complaint_type) AS spellings,
    last(complaint_type ORDER BY uses, complaint_type) AS usual_spelling,
    max(uses) AS usual_requests,
    min(created_on) AS first_date, max(created_on) AS last_date
FROM (
    SELECT *, count(*) OVER (PARTITION BY agency_code, complaint_type) AS uses FROM dated_requests
)
WHERE complaint_type_normalized IS NOT NULL
GROUP BY agency_code, complaint_type_normalized
