-- Each agency group's requests in all 168 hours of the week.
WITH timed AS (
    SELECT agency_group_code, 24 * dayofweek(created_utc) + hour(created_utc) AS slot, created_on
    FROM dated_requests
    WHERE agency_group_code IS NOT NULL AND created_on IS NOT NULL
),
grid AS (
    SELECT agency_group_code, count(*) AS total, unnest(range(168)) AS slot
    FROM timed
    GROUP BY agency_group_code
),
weekdays AS (
    SELECT dayofweek(asof_date) AS weekday, count(*) AS dates FROM log_dates GROUP BY weekday
)
SELECT agency_group_code, slot // 24 + 1 AS asof_dayofweek, slot % 24 AS hour_of_day,
       count(created_on) AS requests, requests / total AS share, requests / dates AS avg_requests
FROM grid LEFT JOIN timed USING (agency_group_code, slot) LEFT JOIN weekdays ON weekday = slot // 24
GROUP BY agency_group_code, slot, total, dates
