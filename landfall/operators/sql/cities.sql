-- The largest figures of each named city.
-- uses: complete_demographics
SELECT
    city,
    state_code,
    max(total_population) AS population,
    max(foreign_born) AS foreign_born,
    max(number_of_veterans) AS veterans,
    max(median_age) AS median_age,
    max(average_household_size) AS household_size
FROM complete_demographics
WHERE city IS NOT NULL AND state_code IS NOT NULL
GROUP BY ALL
