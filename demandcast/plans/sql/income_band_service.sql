-- Request rates and closing times across five income bands of the ZIP codes served.
WITH served AS (
    SELECT zip_code, population,
           ceil(5 * row_number() OVER (ORDER BY median_income, zip_code) / count(*) OVER ())::BIGINT
               AS income_band
    FROM zip_census SEMI JOIN located_requests USING (zip_code)
    WHERE median_income IS NOT NULL AND population > 0
),
bands AS (
    SELECT income_band, count(*) AS zip_codes, sum(population)::BIGINT AS residents
    FROM served
    GROUP BY income_band
)
SELECT
    income_band, agency_group_code, zip_codes, residents AS population, count(*) AS requests,
    1000 * requests / residents AS requests_per_1000, count(valid_hours) AS closed,
    list(valid_hours ORDER BY valid_hours NULLS LAST)[(closed + 1) // 2] AS median_hours
FROM located_requests JOIN served USING (zip_code) JOIN bands USING (income_band)
WHERE agency_group_code IS NOT NULL
GROUP BY income_band, agency_group_code, zip_codes, residents
