-- The agencies' numeric features, one value per row.
UNPIVOT (
    SELECT agency_code, year(asof_date) AS year, has_requests_next_1day AS labelled,
           requests_next_1day AS label,
           COLUMNS(* EXCLUDE (agency_code, asof_date, holiday_name, is_holiday,
                              has_days_since_holiday, has_requests_next_1day,
                              requests_next_1day))::DOUBLE
    FROM agency_daily_features
)
ON COLUMNS(* EXCLUDE (agency_code, year, labelled, label)) INTO NAME feature VALUE value
