-- Each month's ten largest complaint series.
WITH ranked AS (
    SELECT
        created_month AS asof_month,
        row_number() OVER (
            PARTITION BY created_month
            ORDER BY count(*) DESC, agency_code, complaint_type_normalized
        ) AS position,
        agency_code, complaint_type_normalized, count(*) AS requests,
        count(*) / sum(count(*)) OVER (PARTITION BY created_month) AS share
    FROM dated_requests
    WHERE created_on IS NOT NULL AND complaint_type_normalized IS NOT NULL
    GROUP BY created_month, agency_code, complaint_type_normalized
),
compared AS (
    SELECT leader.*,
           max(other.position) FILTER (other.asof_month + INTERVAL 1 MONTH = leader.asof_month)
               AS previous_position,
           max(if(other.asof_month + INTERVAL 1 YEAR = leader.asof_month, other.requests, 0))
               AS requests_year_ago
    FROM ranked AS leader JOIN ranked AS other USING (agency_code, complaint_type_normalized)
    WHERE leader.position <= 10
    GROUP BY ALL
)
SELECT *, requests / nullif(requests_year_ago, 0) - 1 AS growth FROM compared
