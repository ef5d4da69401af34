-- Each agency's whole months as a centred trend and a seasonal index.
WITH framed AS (
    SELECT agency_code, asof_month, requests / request_days AS daily_rate,
           list(daily_rate) OVER around AS rates
    FROM agency_monthly_metrics
    WHERE request_days = day(last_day(asof_month))
    WINDOW around AS (
        PARTITION BY agency_code ORDER BY asof_month ROWS BETWEEN 6 PRECEDING AND 6 FOLLOWING
    )
)
SELECT
    agency_code, asof_month, daily_rate,
    if(len(rates) = 13, (list_avg(rates[:12]) + list_avg(rates[2:])) / 2, NULL) AS trend,
    avg(daily_rate / nullif(trend, 0)) OVER (PARTITION BY agency_code, month(asof_month))
        AS seasonal_index,
    daily_rate / nullif(seasonal_index, 0) AS adjusted_rate
FROM framed
