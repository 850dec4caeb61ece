SELECT i94res AS country_code, i94port AS port, i94addr AS state_code, count(*) AS arrivals
FROM i94_arrivals
WHERE NOT isnan(i94res) AND i94port IS NOT NULL AND i94addr IS NOT NULL
GROUP BY i94res, i94port, i94addr
QUALIFY 1000 * count(*) >= sum(count(*)) OVER ()
