-- Each agency's gap-free daily requests, with the next day's and a same-weekday mean.
SELECT
    agency_code,
    asof_date,
    requests,
    lead(requests) OVER (PARTITION BY agency_code ORDER BY asof_date) AS next_requests,
    avg(requests) OVER (
        PARTITION BY agency_code, dayofweek(asof_date) ORDER BY asof_date ROWS 27 PRECEDING
    ) AS weekday_mean
FROM daily_series
WHERE grain = 'agency'
