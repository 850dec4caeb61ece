-- uses: arrival_climates
SELECT
    climate,
    count(*) AS arrivals,
    count(DISTINCT country_code) AS countries,
    count(*) / sum(count(*)) OVER () AS share
FROM arrival_climates
GROUP BY climate
