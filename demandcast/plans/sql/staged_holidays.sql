-- One home-region holiday per date.
SELECT DISTINCT ON (primary_date) *
FROM holiday_events
WHERE region = 'US'
ORDER BY preholiday_days DESC NULLS LAST, postholiday_days DESC NULLS LAST, holiday_name NULLS LAST
