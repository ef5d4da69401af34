-- Per agency, the rows that show each kind of fault.
SELECT
    agency_code,
    count(*) AS row_count,
    count(*) FILTER (unique_key IS NULL) AS null_keys,
    count(*) FILTER (key_rows > 1) AS shared_key_rows,
    count(*) FILTER (created_date IS NULL) AS undated,
    count(*) FILTER (replace(ifnull(complaint_type, ''), ' ', '') = '') AS blank_types,
    count(*) FILTER (closed_date < created_date) AS closed_before_created,
    count(*) FILTER (closed_date > loaded_at) AS closed_after_load,
    count(*) FILTER (NOT regexp_full_match(incident_zip, '[0-9]{5}')) AS odd_zips
FROM (SELECT *, count(unique_key) OVER (PARTITION BY unique_key) AS key_rows FROM staged_requests)
GROUP BY agency_code
