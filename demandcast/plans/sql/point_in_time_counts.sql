-- Each agency's final counts, and those that were known on the day after.
WITH known AS (
    SELECT agency_code, created_on + age AS asof_date, age
    FROM (SELECT *, unnest(range(28))::INTEGER AS age FROM dated_requests)
    WHERE loaded_on IS NULL OR loaded_on <= asof_date + 1
)
SELECT
    agency_code, asof_date, requests, requests_last_7day, requests_last_28day,
    count(*) FILTER (age = 0) AS known_requests,
    count(*) FILTER (age < 7) AS known_last_7day,
    count(age) AS known_last_28day
FROM agency_daily_metrics LEFT JOIN known USING (agency_code, asof_date)
GROUP BY ALL
