-- Each request's newest accepted message, cleaned, with what its other messages add.
SELECT
    unique_key, message_id, sent_at, created_date, closed_date,
    if(regexp_full_match(agency, '(?s)M.*S OFFICE OF SPECIAL ENFORCEMENT'), 'MOSE',
       if(agency = '3-1-1', 'CITY311', agency)) AS agency_code,
    lower(agency_code) || '-'
        || complaint_type.lower().regexp_replace('[^a-z0-9 ]', '', 'g').replace(' ', '-')
        AS complaint_type_normalized,
    (epoch_us(closed_date) - epoch_us(created_date)) // 3600000000 AS hours_to_close,
    messages,
    closed_date IS NULL AND closings > 0 AS reopened
FROM newest_messages
JOIN (
    SELECT unique_key, count(*) AS messages, count(closed_date) AS closings
    FROM feed_ingest
    WHERE reject_reason IS NULL
    GROUP BY unique_key
) USING (unique_key)
