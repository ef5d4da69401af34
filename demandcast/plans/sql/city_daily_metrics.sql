-- The city's daily counts, labels and rolling measures.
SELECT asof_date, COLUMNS('^(request|complaint_types|avg_|stddev_|has_)')
FROM daily_measures
WHERE grain = 'city'
