-- Requests per day, agency and complaint slug.
SELECT created_on AS asof_date, agency_code, complaint_type_normalized,
       max(complaint_type) AS complaint_type, count(*) AS requests
FROM dated_requests
GROUP BY 1, 2, 3
