-- Each complaint type's daily counts, labels and rolling measures.
SELECT agency_code, complaint_type_normalized, asof_date, COLUMNS('^(request|avg_|stddev_|has_)')
FROM daily_measures
WHERE grain = 'complaint'
