-- uses: complete_demographics, delivered_demographics
WITH stored AS (
    SELECT *
    FROM complete_demographics
    QUALIFY row_number() OVER (
        PARTITION BY city, state, state_code, race
        ORDER BY median_age, male_population, female_population, total_population,
            number_of_veterans, foreign_born, average_household_size, "count"
    ) = 1
),
delivered AS (
    SELECT * EXCLUDE (file_name, line_no)
    FROM delivered_demographics
    QUALIFY row_number() OVER (
        PARTITION BY city, state, state_code, race ORDER BY file_name DESC, line_no DESC
    ) = 1
)
SELECT
    * EXCLUDE (is_change),
    CASE
        WHEN NOT is_change THEN 'kept'
        WHEN count(*) OVER same_key = 1 THEN 'inserted'
        ELSE 'updated'
    END AS action
FROM (
    SELECT *, false AS is_change FROM stored
    UNION ALL
    SELECT *, true FROM (SELECT * FROM delivered EXCEPT SELECT * FROM stored)
)
WINDOW same_key AS (PARTITION BY city, state, state_code, race)
QUALIFY is_change OR count(*) OVER same_key = 1
