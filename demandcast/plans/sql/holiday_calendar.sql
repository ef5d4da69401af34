-- Every date of the log with the nearest holiday whose window covers it.
SELECT
    asof_date,
    region,
    ifnull(nearest.holiday_name, 'none') AS holiday_name,
    primary_date,
    ifnull(nearest.preholiday_days, 0) AS preholiday_days,
    ifnull(nearest.postholiday_days, 0) AS postholiday_days,
    distance IS NOT DISTINCT FROM 0 AS is_holiday,
    dayofweek(asof_date) + 1 AS asof_dayofweek,
    day(asof_date) AS asof_day,
    month(asof_date) AS asof_month,
    year(asof_date) AS asof_year,
    ifnull(distance, 0) AS days_since_holiday,
    distance IS NOT NULL AS has_days_since_holiday,
    12 * asof_year + asof_month AS month_number,
    30 * month_number + asof_day AS day_number,
    sin(month_number) AS sin_month_number,
    cos(month_number) AS cos_month_number,
    sin(day_number) AS sin_day_number,
    cos(day_number) AS cos_day_number
FROM log_dates
LEFT JOIN LATERAL (
    SELECT *, asof_date - primary_date AS distance
    FROM staged_holidays
    WHERE distance BETWEEN -ifnull(preholiday_days, 0)::HUGEINT AND ifnull(postholiday_days, 0)
    ORDER BY abs(distance), primary_date
    LIMIT 1
) AS nearest ON true
