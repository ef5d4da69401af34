-- The rows that the backtest scores, with the number and mean label of their fold's fitted rows.
WITH quarters AS (
    SELECT DISTINCT date_trunc('quarter', asof_date)::DATE AS fold_start
    FROM log_dates
    WHERE year(asof_date) >= 2021
),
fitted AS (
    SELECT *
    FROM quarters
    JOIN agency_days ON asof_date >= fold_start - INTERVAL 2 YEAR AND asof_date < fold_start
    QUALIFY cume_dist() OVER (PARTITION BY fold_start ORDER BY asof_date) <= 0.8
),
folds AS (
    SELECT fold_start, count(*) AS fitted_rows, avg(next_requests) AS fitted_mean
    FROM fitted
    GROUP BY fold_start
)
SELECT agency_code, asof_date, fold_start, fitted_rows, requests_next_1day, fitted_mean
FROM agency_next_day_labels JOIN folds ON fold_start = date_trunc('quarter', asof_date)
