-- Days more than three deviations from the 28 previous days of the same weekday.
SELECT
    agency_code, asof_date, requests,
    avg(requests) OVER history AS expected_requests,
    stddev_samp(requests) OVER history AS stddev_requests,
    (requests - expected_requests) / nullif(stddev_requests, 0) AS z_score,
    if(z_score > 0, 'spike', 'drop') AS direction
FROM agency_days
WINDOW history AS (
    PARTITION BY agency_code, dayofweek(asof_date) ORDER BY asof_date
    ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING
)
QUALIFY count(*) OVER history = 28 AND abs(z_score) > 3.000001
