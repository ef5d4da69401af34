-- Days on which a complaint type exceeds three times its mean of the 28 days before.
SELECT
    agency_code, complaint_type_normalized, asof_date, requests,
    (sum(requests) OVER recent - requests)::BIGINT AS prior_requests,
    28 * requests / nullif(prior_requests, 0) AS surge_ratio
FROM daily_series
WHERE grain = 'complaint'
WINDOW recent AS (
    PARTITION BY agency_code, complaint_type_normalized ORDER BY asof_date ROWS 28 PRECEDING
)
QUALIFY requests >= 3 AND 28 * requests > 3 * prior_requests
