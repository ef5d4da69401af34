-- Each agency's weeks. past lists the weeks back from this one, and future those after it.
WITH weeks AS (
    SELECT week AS asof_week, agency_code, max(holiday_name) AS holiday_name,
           count(*) AS request_days, sum(requests)::BIGINT AS requests
    FROM agency_periods
    GROUP BY week, agency_code
),
framed AS (
    SELECT
        *,
        (sum(requests) OVER (PARTITION BY asof_week))::BIGINT AS city_requests,
        list_reverse(list(requests) OVER (agency ORDER BY asof_week)) AS past,
        list_reverse(list(requests) OVER (agency ORDER BY asof_week DESC))[2:] AS future
    FROM weeks
    WINDOW agency AS (PARTITION BY agency_code)
)
SELECT
    * EXCLUDE (past, future),
    requests / nullif(city_requests, 0) AS pct_city_requests,
    future[1] AS requests_next_1week,
    list_sum(future[:4])::BIGINT AS requests_next_4week,
    list_sum(past[:4])::BIGINT AS requests_last_4week,
    list_sum(past[:12])::BIGINT AS requests_last_12week,
    list_sum(past[:28])::BIGINT AS requests_last_28week,
    list_sum(past[:52])::BIGINT AS requests_last_52week,
    list_avg(past[:4]) AS avg_requests_last_4week,
    list_avg(past[:12]) AS avg_requests_last_12week,
    list_avg(past[:28]) AS avg_requests_last_28week,
    list_avg(past[:52]) AS avg_requests_last_52week,
    list_avg(past[4:7]) AS avg_requests_prev_3day,
    list_avg(past[8:15]) AS avg_requests_prev_7day,
    list_avg(past[15:29]) AS avg_requests_prev_14day,
    list_avg(past[29:57]) AS avg_requests_prev_28day,
    list_avg(past[91:181]) AS avg_requests_prev_90day,
    list_avg(past[181:361]) AS avg_requests_prev_180day,
    list_avg(past[366:731]) AS avg_requests_prev_365day
FROM framed
