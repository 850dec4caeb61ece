-- uses: filings
WITH RECURSIVE flows AS (
    SELECT country_code, i94addr AS state_code, count(*) AS observed FROM filings GROUP BY ALL
),
estimates AS (
    SELECT 0 AS step, pair.*, coalesce(u.observed, 0) AS u, coalesce(v.observed, 0) AS v,
        pair.observed::DOUBLE AS x
    FROM flows pair
    LEFT JOIN flows u ON u.country_code = pair.country_code AND u.state_code IS NULL
    LEFT JOIN flows v ON v.state_code = pair.state_code AND v.country_code IS NULL
    WHERE pair.country_code IS NOT NULL AND pair.state_code IS NOT NULL
    UNION ALL
    SELECT step + 1, country_code, state_code, observed, u, v,
        observed + u * x / sum(x) OVER (PARTITION BY country_code)
            + v * x / sum(x) OVER (PARTITION BY state_code)
    FROM estimates
    WHERE step < 10
)
SELECT country_code, state_code, observed, x AS estimated FROM estimates WHERE step = 10
