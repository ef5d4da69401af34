-- The agencies' daily feature table.
SELECT * EXCLUDE (grain, has_requests_next_7day) FROM daily_features WHERE grain = 'agency'
