-- The training years' labelled rows in four feature groups, with the latest fifth held out.
SELECT
    requests_next_1day, agency_code, asof_date,
    COLUMNS('holiday|_number$|^requests$|_last_\d+day$|^requests_pop_'),
    5 * count(*) OVER (ORDER BY asof_date) > 4 * count(*) OVER () AS held_out
FROM agency_daily_features
WHERE has_requests_next_1day AND year(asof_date) IN (2019, 2020)
