-- uses: filings
WITH used AS (
    SELECT country_code, month(arrival_date)::INT AS arrival_month, count(*) AS n
    FROM filings
    WHERE year(arrival_date) = 2016 AND country_code IS NOT NULL
    GROUP BY ALL
)
SELECT
    country_code,
    arrival_month,
    coalesce(n, 0) AS arrivals,
    (coalesce(n, 0) - lag(n) OVER by_month) / lag(n) OVER by_month AS growth,
    (sum(coalesce(n, 0)) OVER by_month)::BIGINT AS year_to_date
FROM (SELECT DISTINCT country_code, unnest(range(1, 13))::INT AS arrival_month FROM used)
LEFT JOIN used USING (country_code, arrival_month)
WINDOW by_month AS (PARTITION BY country_code ORDER BY arrival_month)
