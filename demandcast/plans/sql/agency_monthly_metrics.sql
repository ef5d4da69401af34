-- Each agency's months. past lists the months back from this one, and future those after it.
WITH months AS (
    SELECT month AS asof_month, agency_code, max(holiday_name) AS holiday_name,
           count(*) AS request_days, sum(requests)::BIGINT AS requests
    FROM agency_periods
    GROUP BY month, agency_code
),
framed AS (
    SELECT
        *,
        (sum(requests) OVER city)::BIGINT AS city_requests,
        request_days / max(request_days) OVER city AS pct_city_request_days,
        list_reverse(list(requests) OVER (agency ORDER BY asof_month)) AS past,
        list_reverse(list(requests) OVER (agency ORDER BY asof_month DESC))[2:] AS future
    FROM months
    WINDOW agency AS (PARTITION BY agency_code), city AS (PARTITION BY asof_month)
)
SELECT
    * EXCLUDE (past, future),
    requests / nullif(city_requests, 0) AS pct_city_requests,
    future[1] AS requests_next_1month,
    list_sum(future[:12])::BIGINT AS requests_next_12month,
    list_sum(past[:3])::BIGINT AS requests_last_3month,
    list_sum(past[:6])::BIGINT AS requests_last_6month,
    list_sum(past[:12])::BIGINT AS requests_last_12month,
    list_avg(past[:3]) AS avg_requests_last_3month,
    list_avg(past[:6]) AS avg_requests_last_6month,
    list_avg(past[:12]) AS avg_requests_last_12month,
    past[2] AS requests_prev_1month,
    list_sum(past[4:6])::BIGINT AS requests_prev_3month,
    list_sum(past[7:12])::BIGINT AS requests_prev_6month,
    list_sum(past[13:24])::BIGINT AS requests_prev_12month,
    requests / nullif(requests_prev_1month, 0) - 1 AS requests_pop_1month,
    requests_last_3month / nullif(requests_prev_3month, 0) - 1 AS requests_pop_3month,
    requests_last_6month / nullif(requests_prev_6month, 0) - 1 AS requests_pop_6month,
    requests_last_12month / nullif(requests_prev_12month, 0) - 1 AS requests_pop_12month
FROM framed
