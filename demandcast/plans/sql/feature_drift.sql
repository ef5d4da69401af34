-- How far each agency's features moved between the training and the scoring years.
WITH sides AS (
    SELECT agency_code, feature,
           if(year IN (2019, 2020), value, NULL) AS trained,
           if(year >= 2021, value, NULL) AS scored,
           min(trained) OVER series AS low, max(trained) OVER series AS high
    FROM feature_values
    WHERE feature <> 'requests_next_7day'
    WINDOW series AS (PARTITION BY agency_code, feature)
)
SELECT
    agency_code, feature,
    avg(trained) AS train_mean,
    -- Equal values can differ in their last bits here, since each frame is added up on its own.
    stddev_samp(trained) * (max(trained) - min(trained) > 1e-12)::INTEGER AS train_stddev,
    avg(scored) AS score_mean,
    stddev_samp(scored) AS score_stddev,
    avg((scored < low - 1e-6 OR scored > high + 1e-6)::INTEGER) AS outside_share,
    (score_mean - train_mean) / nullif(train_stddev, 0) AS shift
FROM sides
GROUP BY agency_code, feature
