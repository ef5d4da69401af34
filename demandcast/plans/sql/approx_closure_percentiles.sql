-- Closing-time percentiles of every complaint type, every agency and the city.
SELECT
    CASE grouping(agency_code, complaint_type_normalized)
        WHEN 0 THEN 'type' WHEN 1 THEN 'agency' ELSE 'city'
    END AS level,
    agency_code, complaint_type_normalized, count(*) AS closed,
    min(valid_hours) AS min_hours,
    list_sort(list(valid_hours))[(closed + 1) // 2] AS p50_hours,
    list_sort(list(valid_hours))[(9 * closed + 9) // 10] AS p90_hours,
    list_sort(list(valid_hours))[(99 * closed + 99) // 100] AS p99_hours,
    max(valid_hours) AS max_hours
FROM dated_requests
WHERE valid_hours IS NOT NULL AND complaint_type_normalized IS NOT NULL
GROUP BY ROLLUP (agency_code, complaint_type_normalized)
HAVING closed > 0
