-- Each slope is that of the target on what the other predictor leaves unexplained of this one.
-- uses: filings, homes, cities
WITH points AS (
    SELECT ln(count(*)) AS y, average_temperature AS t, ln(people) AS p
    FROM filings
    JOIN homes USING (country_code)
    JOIN (SELECT state_code, sum(population) AS people FROM cities GROUP BY ALL HAVING people > 0)
        ON state_code = i94addr
    WHERE average_temperature IS NOT NULL
    GROUP BY country_code, state_code, average_temperature, people
),
unexplained AS (
    SELECT *, t - p * regr_slope(t, p) OVER () AS own_t, p - t * regr_slope(p, t) OVER () AS own_p
    FROM points
    QUALIFY pow(corr(t, p) OVER (), 2) < 1 - 1e-10
),
fit AS (
    SELECT regr_slope(y, own_t) AS per_degree, regr_slope(y, own_p) AS per_log,
        avg(y) - per_degree * avg(t) - per_log * avg(p) AS intercept
    FROM unexplained
)
SELECT
    unnest(['intercept', 'temperature', 'log_population']) AS term,
    unnest([intercept, per_degree, per_log]) AS coefficient,
    (SELECT count(*) FROM points) AS points
FROM fit
