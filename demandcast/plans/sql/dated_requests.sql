-- The cleaned requests with the UTC dates of their times, whatever the session's time zone.
SELECT
    *,
    make_timestamp(epoch_us(created_date)) AS created_utc,
    created_utc::DATE AS created_on,
    date_trunc('month', created_utc)::DATE AS created_month,
    make_timestamp(epoch_us(loaded_at))::DATE AS loaded_on,
    if(closed_date >= created_date, hours_to_close, NULL) AS valid_hours
FROM staged_requests
