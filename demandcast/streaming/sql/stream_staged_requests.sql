-- Every request that has arrived, cleaned, with the reason for its quarantine if there is one.
SELECT
    unique_key, created_date, closed_date, agency, complaint_type, agency_code, agency_group_code,
    complaint_type_normalized, hours_to_close, created_month,
    CASE WHEN unique_key IS NULL THEN 'no_key' WHEN created_on IS NULL THEN 'no_date' END
        AS reject_reason
FROM dated_requests
