-- Each agency's runs of days without a usable forecast. A run ends at the next usable day.
WITH days AS (
    SELECT agency_code, asof_date, requests, predicted_requests_next_1day AS forecast,
           count(forecast) OVER (PARTITION BY agency_code ORDER BY asof_date) AS usable_so_far
    FROM agency_days LEFT JOIN newest_predictions USING (agency_code, asof_date)
    WHERE year(asof_date) >= 2021
)
SELECT agency_code, min(asof_date) AS gap_start, max(asof_date) AS gap_end, count(*) AS gap_days,
       sum(requests)::BIGINT AS requests
FROM days
WHERE forecast IS NULL
GROUP BY agency_code, usable_so_far
