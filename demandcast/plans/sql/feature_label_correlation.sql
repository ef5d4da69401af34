-- Each feature's correlation with the label in the training years, overall and within agencies.
WITH centred AS (
    SELECT feature, value, label,
           (value - avg(value) OVER series)
               * (max(value) OVER series - min(value) OVER series > 1e-12)::INTEGER AS own_value,
           label - avg(label) OVER series AS own_label
    FROM feature_values
    WHERE labelled AND year IN (2019, 2020)
    WINDOW series AS (PARTITION BY agency_code, feature)
),
screened AS (
    SELECT column_name AS feature
    FROM (DESCRIBE SELECT * FROM agency_daily_features)
    WHERE column_type IN ('BIGINT', 'DOUBLE') AND column_name <> 'requests_next_1day'
)
SELECT
    feature, count(value) AS row_count,
    nullif(corr(value, label), 'NaN') AS correlation,
    nullif(corr(own_value, own_label), 'NaN') AS within_agency_correlation,
    feature = 'requests_next_7day' AS forward_looking
FROM screened LEFT JOIN centred USING (feature)
GROUP BY feature
