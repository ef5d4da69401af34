-- Every request with its codes, its complaint slug and its hours to close.
WITH agencies AS (
    SELECT DISTINCT
        agency,
        agency[1] = 'M' AND ends_with(agency, 'S OFFICE OF SPECIAL ENFORCEMENT') AS special,
        -- The low-volume agencies.
        agency IN ('3-1-1', 'DCAS', 'ACS', 'TAX', 'DVS', 'DCP', 'DORIS', 'FDNY', 'TAT', 'COIB',
                   'CEO', 'MOC', 'OMB') AS minor,
        if(special, 'MOSE', if(agency = '3-1-1', 'CITY311', agency)) AS agency_code,
        if(special OR minor, 'OTHER', agency) AS agency_group_code
    FROM service_requests
)
SELECT
    lower(agency_code) || '-'
        || complaint_type.lower().regexp_replace('[^a-z0-9 ]', '', 'g').replace(' ', '-')
        AS complaint_type_normalized,
    agency_code,
    agency_group_code,
    service_requests.*,
    (epoch_us(closed_date) - epoch_us(created_date)) // 3600000000 AS hours_to_close
FROM service_requests LEFT JOIN agencies USING (agency)
