-- Every daily series with its calendar, labels and measures. Each statistic is stated once, for a
-- span of n, and the spans are then turned into columns.
WITH days AS (
    SELECT *, dense_rank() OVER (ORDER BY grain, agency_code, complaint_type_normalized) AS series
    FROM daily_series
),
by_span AS (
    SELECT
        series, asof_date, n,
        (sum(requests) OVER (daily ROWS BETWEEN 1 FOLLOWING AND n FOLLOWING))::BIGINT AS ahead,
        (sum(requests) OVER (daily ROWS n - 1 PRECEDING))::BIGINT AS total,
        count(nullif(requests, 0)) OVER (daily ROWS n - 1 PRECEDING) AS active,
        stddev_samp(requests) OVER (daily ROWS n - 1 PRECEDING) AS deviation,
        avg(requests) OVER (daily ROWS n - 1 PRECEDING) AS recent,
        avg(requests) OVER (daily ROWS BETWEEN 2 * n PRECEDING AND n PRECEDING) AS earlier,
        avg(requests) OVER (weekly ROWS n - 1 PRECEDING) AS recent_dow,
        avg(requests) OVER (weekly ROWS BETWEEN 2 * n PRECEDING AND n PRECEDING) AS earlier_dow
    FROM (SELECT *, unnest([1, 3, 7, 14, 28, 90, 180, 365]) AS n FROM days)
    WINDOW daily AS (PARTITION BY series, n ORDER BY asof_date),
           weekly AS (PARTITION BY series, n, dayofweek(asof_date) ORDER BY asof_date)
),
wide AS (
    PIVOT by_span ON n IN (1, 3, 7, 14, 28, 90, 180, 365)
    USING first(ahead) AS ahead, first(ahead IS NOT NULL) AS known, first(total) AS total,
          first(active) AS active, first(deviation) AS deviation,
          first(deviation / nullif(recent, 0)) AS variation,
          first(recent) AS recent, first(earlier) AS earlier,
          first(recent / nullif(earlier, 0) - 1) AS growth,
          first(recent_dow) AS recent_dow, first(earlier_dow) AS earlier_dow,
          first(recent_dow / nullif(earlier_dow, 0) - 1) AS growth_dow
    GROUP BY series, asof_date
)
SELECT
    days.* EXCLUDE (series),
    COLUMNS('^(1|7)_ahead$') AS 'requests_next_\1day',
    COLUMNS('^(3|7|\d\d+)_total$') AS 'requests_last_\1day',
    COLUMNS('^(3|7|\d\d+)_recent$') AS 'avg_requests_last_\1day',
    COLUMNS('^(3|7|\d\d+)_earlier$') AS 'avg_requests_prev_\1day',
    COLUMNS('^(7|14|28)_recent_dow$') AS 'avg_requests_last_\1day_dow',
    COLUMNS('^(7|14|28)_earlier_dow$') AS 'avg_requests_prev_\1day_dow',
    COLUMNS('^(3|7|\d\d+)_deviation$') AS 'stddev_requests_last_\1day',
    COLUMNS('^(3|7|\d\d+)_active$') AS 'request_days_last_\1day',
    COLUMNS('^(3|7|\d\d+)_variation$') AS 'cv_requests_last_\1day',
    COLUMNS('^(3|7|\d\d+)_growth$') AS 'requests_pop_\1day',
    COLUMNS('^(7|14|28)_growth_dow$') AS 'requests_pop_\1day_dow',
    COLUMNS('^(1|7)_known$') AS 'has_requests_next_\1day'
FROM days JOIN wide USING (series, asof_date)
