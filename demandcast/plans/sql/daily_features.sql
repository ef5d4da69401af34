-- The features of every daily series, with 0 for undefined measures.
SELECT
    grain, asof_date, agency_code,
    holiday_name, is_holiday, postholiday_days, preholiday_days,
    COLUMNS('days_since_holiday$|_number$'),
    requests, complaint_types,
    COLUMNS('^has_requests_next'),
    ifnull(COLUMNS('^requests_next.*'), 0) AS '\0',
    ifnull(COLUMNS('^(avg_requests_last|stddev|request_days|cv|requests_pop)_.*day$'), 0) AS '\0',
    ifnull(COLUMNS('^(avg_requests_last|requests_pop)_.*_dow$'), 0) AS '\0'
FROM daily_measures JOIN holiday_calendar USING (asof_date)
