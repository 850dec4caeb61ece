-- uses: measurements
SELECT
    city,
    country,
    count(DISTINCT dt) FILTER (spread > 0) AS conflicting_dates,
    min(dt) FILTER (spread > 0) AS first_date,
    max(dt) FILTER (spread > 0) AS last_date,
    max(spread) AS widest_spread,
    count(DISTINCT [latitude, longitude]) FILTER ((latitude || longitude) IS NOT NULL) AS positions
FROM (
    SELECT *,
        max(average_temperature) OVER one_date - min(average_temperature) OVER one_date AS spread
    FROM measurements
    WHERE dt IS NOT NULL AND city IS NOT NULL AND country IS NOT NULL
    WINDOW one_date AS (PARTITION BY dt, city, country)
)
GROUP BY ALL
HAVING max(spread) > 0
