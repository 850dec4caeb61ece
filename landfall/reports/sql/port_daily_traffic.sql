-- uses: filings
WITH used AS (
    SELECT i94port AS port, arrival_date, count(*) AS n
    FROM filings
    WHERE year(arrival_date) = 2016 AND i94port IS NOT NULL
    GROUP BY ALL
),
series AS (
    SELECT port, arrival_date, coalesce(n, 0) AS arrivals
    FROM (
        SELECT port, DATE '2016-01-01' + unnest(range(366))::INT AS arrival_date
        FROM (SELECT DISTINCT port FROM used)
    )
    LEFT JOIN used USING (port, arrival_date)
)
SELECT
    *,
    if(arrival_date >= '2016-01-07', avg(arrivals) OVER (by_day ROWS 6 PRECEDING), NULL)
        AS mean_7_days,
    if(arrival_date >= '2016-01-29', arrivals, NULL)
        / nullif(avg(arrivals) OVER (by_day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING), 0)
        AS surge_ratio
FROM series
WINDOW by_day AS (PARTITION BY port ORDER BY arrival_date)
