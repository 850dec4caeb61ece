-- uses: cities
SELECT
    state_code,
    count(*) AS cities,
    sum(population)::BIGINT AS population,
    sum(foreign_born)::BIGINT AS foreign_born,
    sum(veterans)::BIGINT AS veterans,
    sum(median_age * population) / nullif(sum(population) FILTER (median_age IS NOT NULL), 0)
        AS mean_age,
    sum(household_size * population) / nullif(sum(population), 0) AS household_size
FROM cities
GROUP BY state_code
