-- uses: filings
SELECT
    visatype,
    count(*) FILTER (days >= 0) AS stays,
    count(*) FILTER (days IS NULL) AS no_departure,
    count(*) FILTER (days < 0) AS reversed,
    avg(days) FILTER (days >= 0) AS mean_days,
    quantile_disc(days, 0.5) FILTER (days >= 0) AS median_days,
    quantile_disc(days, 0.9) FILTER (days >= 0) AS p90_days
FROM (SELECT *, (departure_date - arrival_date)::INT AS days FROM filings)
WHERE arrival_date IS NOT NULL
GROUP BY ALL
