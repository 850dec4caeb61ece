-- All columns but the surrogate id.
-- uses: delivered_demographics
SELECT * EXCLUDE (file_name, line_no)
    RENAME (number_of_veterans AS num_of_veterans, average_household_size AS avg_household_size)
FROM delivered_demographics
QUALIFY row_number() OVER (
    PARTITION BY city, state, state_code, race ORDER BY file_name, line_no
) = 1
