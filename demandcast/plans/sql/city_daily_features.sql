-- The city's daily feature table.
SELECT * EXCLUDE (grain, agency_code) FROM daily_features WHERE grain = 'city'
