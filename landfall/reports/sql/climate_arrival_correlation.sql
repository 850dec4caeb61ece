-- uses: filings, homes
WITH points AS (
    SELECT country_code, average_temperature AS x, count(*) AS y
    FROM filings JOIN homes USING (country_code)
    WHERE average_temperature IS NOT NULL
    GROUP BY ALL
),
ranked AS (
    SELECT
        *,
        rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2 AS x_rank,
        rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2 AS y_rank
    FROM points
)
SELECT
    count(*) AS countries,
    nullif(corr(x, y), 'NaN') AS pearson,
    nullif(corr(x_rank, y_rank), 'NaN') AS spearman,
    nullif(regr_slope(y, x), 'NaN') AS slope
FROM ranked
