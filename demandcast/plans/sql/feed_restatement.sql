-- The published agency counts that differ between the log before the feed and after it.
WITH versions AS (
    SELECT 'before' AS side, created_date, agency FROM service_requests
    UNION ALL
    SELECT 'after', created_date, agency FROM feed_upsert
),
coded AS (
    SELECT side, make_timestamp(epoch_us(created_date))::DATE AS asof_date, 1 AS request,
           CASE WHEN agency LIKE 'M%S OFFICE OF SPECIAL ENFORCEMENT' THEN 'MOSE'
                WHEN agency = '3-1-1' THEN 'CITY311' ELSE agency END AS agency_code
    FROM versions
),
dates AS (
    SELECT side, generate_series(min(asof_date), max(asof_date), INTERVAL 1 DAY).unnest()::DATE
        AS asof_date
    FROM coded
    GROUP BY side
),
periods AS (
    SELECT side, grain, earlier, agency_code, count(request) AS requests,
           CASE grain WHEN 'day' THEN asof_date
                      WHEN 'week' THEN asof_date - dayofweek(asof_date)::INTEGER
                      ELSE date_trunc('month', asof_date)::DATE END AS period_start
    FROM (SELECT DISTINCT side, agency_code FROM coded WHERE agency_code IS NOT NULL)
    JOIN dates USING (side)
    LEFT JOIN coded USING (side, agency_code, asof_date),
    (VALUES ('day', 27), ('week', 3), ('month', 2)) AS grains (grain, earlier)
    GROUP BY ALL
),
published AS (
    SELECT *, sum(requests) OVER (
        PARTITION BY side, grain, agency_code ORDER BY period_start ROWS earlier PRECEDING
    )::BIGINT AS recent
    FROM periods
)
SELECT grain, agency_code, period_start,
       max(requests) FILTER (side = 'before') AS requests_before,
       max(requests) FILTER (side = 'after') AS requests_after,
       max(recent) FILTER (side = 'before') AS trailing_before,
       max(recent) FILTER (side = 'after') AS trailing_after
FROM published
GROUP BY ALL
HAVING requests_before IS DISTINCT FROM requests_after
    OR trailing_before IS DISTINCT FROM trailing_after
