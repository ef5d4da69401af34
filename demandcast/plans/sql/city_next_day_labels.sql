-- The rows of the city's next-day model, with their labels.
SELECT asof_date, requests_next_1day FROM city_daily_metrics
