-- The product-limit estimate of each agency's share of requests closed within so many days.
WITH lifetimes AS (
    SELECT agency_code, ends, epoch_us(created_date) AS opens, epoch_us(closed_date) AS closes,
           ifnull(closes < opens, false) AS invalid,
           ifnull(closes < ends, false) AND NOT invalid AS closed
    FROM latest_request_versions
    JOIN (SELECT DISTINCT agency, agency_code FROM staged_requests) USING (agency),
    (SELECT epoch_us(max(created_on) + 1) AS ends FROM dated_requests)
    WHERE created_date IS NOT NULL
),
queued AS (
    -- Taken one by one, an hour's closings come before the requests that are last seen in it.
    SELECT agency_code, invalid, closed,
           if(closed, ceil((closes - opens) / 3.6e9), floor((ends - opens) / 3.6e9))::BIGINT AS hours,
           row_number() OVER (PARTITION BY agency_code, invalid ORDER BY hours DESC, closed) AS waiting
    FROM lifetimes
),
curve AS (
    SELECT *, 1 - product(1 - closed::INTEGER / waiting)
        OVER (PARTITION BY agency_code, invalid ORDER BY waiting DESC) AS share
    FROM queued
)
SELECT
    agency_code, count(*) AS requests, count(*) FILTER (invalid) AS invalid_closings,
    count(*) FILTER (NOT closed AND NOT invalid) AS still_open,
    max(if(hours <= 24, share, 0)) AS closed_within_1day,
    max(if(hours <= 24 * 7, share, 0)) AS closed_within_7day,
    max(if(hours <= 24 * 30, share, 0)) AS closed_within_30day,
    max(if(hours <= 24 * 90, share, 0)) AS closed_within_90day,
    min(hours) FILTER (round(share, 9) >= 0.5) AS median_hours
FROM curve
GROUP BY agency_code
