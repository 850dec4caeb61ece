-- uses: arrivals, cities
SELECT
    state_code,
    arrivals,
    count(city) AS cities,
    sum(population)::BIGINT AS population,
    sum(foreign_born)::BIGINT AS foreign_born,
    sum(veterans)::BIGINT AS veterans,
    sum(median_age * population) / nullif(sum(population) FILTER (median_age IS NOT NULL), 0)
        AS mean_age,
    1000 * arrivals / nullif(sum(population), 0) AS arrivals_per_1000
FROM (SELECT i94addr AS state_code, count(*) AS arrivals FROM arrivals GROUP BY ALL)
LEFT JOIN cities USING (state_code)
GROUP BY state_code, arrivals
