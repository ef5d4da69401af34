-- The requests that fail the key test.
SELECT * FROM service_requests WHERE unique_key IS NULL
