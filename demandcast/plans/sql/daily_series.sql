-- Gap-free daily counts of the city, of each agency and of each complaint type.
WITH members AS (
    SELECT 'city' AS grain, NULL AS agency_code, NULL AS slug, created_on,
           complaint_type_normalized AS kind
    FROM dated_requests
    UNION ALL
    SELECT 'agency', agency_code, NULL, created_on, complaint_type_normalized
    FROM dated_requests WHERE agency_code IS NOT NULL
    UNION ALL
    SELECT 'complaint', agency_code, complaint_type_normalized,
           if(complaint_type IS NULL, NULL, created_on), NULL
    FROM dated_requests WHERE agency_code IS NOT NULL
),
counted AS (
    SELECT {grain: grain, agency_code: agency_code, complaint_type_normalized: slug} AS series,
           created_on AS asof_date, count(*) AS rows_seen, count(DISTINCT kind) AS kinds_seen
    FROM members
    GROUP BY ALL
),
grid AS (
    SELECT series, unnest((SELECT list(asof_date) FROM log_dates)) AS asof_date
    FROM (SELECT DISTINCT series FROM counted)
)
SELECT unnest(series), asof_date,
       ifnull(rows_seen, 0) AS requests, ifnull(kinds_seen, 0) AS complaint_types
FROM grid LEFT JOIN counted USING (series, asof_date)
