-- uses: arrival_numbers
SELECT
    column_name,
    count(number) AS n,
    avg(number) AS mean,
    stddev_samp(number) AS std,
    min(number) AS minimum,
    quantile_cont(number, 0.25) AS p25,
    quantile_cont(number, 0.5) AS p50,
    quantile_cont(number, 0.75) AS p75,
    max(number) AS maximum
FROM (SELECT column_name, if(isnan(value), NULL, value) AS number FROM arrival_numbers)
GROUP BY ALL
