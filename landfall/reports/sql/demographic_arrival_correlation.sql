-- uses: cities
WITH points AS (
    SELECT
        sum(population) AS people,
        sum(foreign_born) / sum(population) AS foreign_born_share,
        sum(veterans) / sum(population) AS veteran_share,
        round(sum(household_size * population) / sum(population), 12) AS household_size,
        (SELECT count(*) FROM i94_arrivals WHERE i94addr = state_code) AS y
    FROM cities
    WHERE population > 0
    GROUP BY state_code
)
SELECT
    unnest(['population', 'foreign_born_share', 'veteran_share', 'household_size']) AS measure,
    count(*) AS states,
    nullif(unnest([
        corr(people, y), corr(foreign_born_share, y),
        corr(veteran_share, y), corr(household_size, y)
    ]), 'NaN') AS pearson
FROM points
