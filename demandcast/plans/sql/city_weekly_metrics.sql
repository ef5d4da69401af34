-- The city's weeks. past lists the weeks back from this one, and future those after it.
WITH weeks AS (
    SELECT week AS asof_week, count(DISTINCT agency_code) AS agency_count,
           max(holiday_name) AS holiday_name, count(DISTINCT asof_date) AS request_days,
           sum(requests)::BIGINT AS requests
    FROM agency_periods
    GROUP BY week
),
framed AS (
    SELECT *, list_reverse(list(requests) OVER (ORDER BY asof_week)) AS past,
           list_reverse(list(requests) OVER (ORDER BY asof_week DESC))[2:] AS future
    FROM weeks
)
SELECT
    * EXCLUDE (past, future),
    future[1] AS requests_next_1week,
    list_sum(future[:12])::BIGINT AS requests_next_12week,
    list_sum(past[:3])::BIGINT AS requests_last_3week,
    list_sum(past[:6])::BIGINT AS requests_last_6week,
    list_sum(past[:12])::BIGINT AS requests_last_12week,
    list_avg(past[:3]) AS avg_requests_last_3week,
    list_avg(past[:6]) AS avg_requests_last_6week,
    list_avg(past[:12]) AS avg_requests_last_12week,
    list_avg(past[4:6]) AS avg_requests_prev_3week,
    list_avg(past[7:12]) AS avg_requests_prev_6week,
    list_avg(past[13:24]) AS avg_requests_prev_12week
FROM framed
