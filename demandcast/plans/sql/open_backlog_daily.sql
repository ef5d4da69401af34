-- Each agency's openings and closings, and the requests that are open on each date.
WITH lifetimes AS (
    SELECT agency_code, make_timestamp(epoch_us(created_date))::DATE AS opens,
           greatest(ifnull(make_timestamp(epoch_us(closed_date))::DATE, 'infinity'), opens)
               AS closes
    FROM latest_request_versions
    JOIN (SELECT DISTINCT agency, agency_code FROM staged_requests) USING (agency)
    WHERE created_date IS NOT NULL
),
grid AS (
    SELECT agency_code, unnest((
        SELECT generate_series(min(opens), max(opens), INTERVAL 1 DAY) FROM lifetimes
    ))::DATE AS asof_date
    FROM (SELECT DISTINCT agency_code FROM lifetimes)
)
SELECT
    grid.agency_code, asof_date,
    count(*) FILTER (opens = asof_date) AS opened,
    count(*) FILTER (closes = asof_date) AS closed,
    count(*) FILTER (closes > asof_date) AS backlog,
    avg(asof_date - opens) FILTER (closes > asof_date) AS mean_age_days
FROM grid
LEFT JOIN lifetimes
    ON grid.agency_code = lifetimes.agency_code AND asof_date BETWEEN opens AND closes
GROUP BY grid.agency_code, asof_date
