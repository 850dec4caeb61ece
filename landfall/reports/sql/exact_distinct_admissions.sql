-- The figures that approx_distinct_admissions estimates.
SELECT
    i94res AS country_code,
    coalesce(i94mon, 0)::INT AS file_month,
    count(*) AS arrivals,
    count(DISTINCT admnum) AS admissions
FROM i94_arrivals
WHERE admnum > 0 AND NOT isnan(i94res) AND i94mon IN (FROM range(1, 13))
GROUP BY GROUPING SETS ((i94res, i94mon), (i94res))
