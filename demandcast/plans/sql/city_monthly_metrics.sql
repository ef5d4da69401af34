-- The city's months. past lists the months back from this one, and future those after it.
WITH months AS (
    SELECT month AS asof_month_date, month(month) AS asof_month, year(month) AS asof_year,
           count(DISTINCT agency_code) AS agency_count,
           count(DISTINCT holiday_name) AS holiday_count,
           count(DISTINCT asof_date) AS request_days, sum(requests)::BIGINT AS requests
    FROM agency_periods
    GROUP BY month
),
framed AS (
    SELECT *, list_reverse(list(requests) OVER (ORDER BY asof_month_date)) AS past,
           list_reverse(list(requests) OVER (ORDER BY asof_month_date DESC))[2:] AS future
    FROM months
)
SELECT
    * EXCLUDE (past, future),
    future[1] AS requests_next_1month,
    list_sum(future[:12])::BIGINT AS requests_next_12month,
    list_sum(past[:3])::BIGINT AS requests_last_3month,
    list_sum(past[:6])::BIGINT AS requests_last_6month,
    list_sum(past[:12])::BIGINT AS requests_last_12month,
    list_avg(past[4:6]) AS avg_requests_prev_3month,
    list_avg(past[7:12]) AS avg_requests_prev_6month,
    list_avg(past[13:24]) AS avg_requests_prev_12month
FROM framed
