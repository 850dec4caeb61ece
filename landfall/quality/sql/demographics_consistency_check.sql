WITH named AS (
    SELECT *, count(DISTINCT total_population) OVER (PARTITION BY city, state_code) AS totals
    FROM city_demographics
    WHERE city IS NOT NULL AND state_code IS NOT NULL
)
SELECT city, state_code, 'sex_total' AS problem, count(*) AS row_count
FROM named
WHERE male_population::BIGINT + female_population <> total_population
GROUP BY ALL
UNION ALL
SELECT city, state_code, 'part_exceeds_total', count(*)
FROM named
WHERE number_of_veterans > total_population OR foreign_born > total_population
    OR "count" > total_population
GROUP BY ALL
UNION ALL
SELECT city, state_code, 'totals_disagree', count(total_population)
FROM named
WHERE totals > 1
GROUP BY ALL
