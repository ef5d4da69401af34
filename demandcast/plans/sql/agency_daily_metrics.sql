-- Each agency's daily counts, labels and rolling measures.
SELECT agency_code, asof_date, COLUMNS('^(request|complaint_types|avg_|stddev_|has_)')
FROM daily_measures
WHERE grain = 'agency'
