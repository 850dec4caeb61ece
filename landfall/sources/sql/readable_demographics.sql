-- The demographics lines that decode cleanly.
-- uses: csv_lines, number_patterns
SELECT
    file_name,
    line_no,
    nullif(fields[1], '') AS city,
    nullif(fields[2], '') AS state,
    nullif(try_cast(fields[3] AS DOUBLE), 'NaN') AS median_age,
    try_cast(fields[4] AS INT) AS male_population,
    try_cast(fields[5] AS INT) AS female_population,
    try_cast(fields[6] AS INT) AS total_population,
    try_cast(fields[7] AS INT) AS number_of_veterans,
    try_cast(fields[8] AS INT) AS foreign_born,
    nullif(try_cast(fields[9] AS DOUBLE), 'NaN') AS average_household_size,
    nullif(fields[10], '') AS state_code,
    nullif(fields[11], '') AS race,
    try_cast(fields[12] AS INT) AS "count"
FROM (SELECT *, (SELECT p FROM number_patterns p) AS p FROM csv_lines)
WHERE table_name = 'demographics_csv_lines' AND line_no <> 1 AND len(fields) = 12
    AND regexp_full_match(fields[3], p.double_pattern)
    AND regexp_full_match(fields[9], p.double_pattern)
    AND list_bool_and(list_transform(
        fields[4:8] || [fields[12]],
        lambda f: regexp_full_match(f, p.int_pattern)
            AND (try_cast(f AS INT) IS NOT NULL OR NOT regexp_matches(f, '\d'))
    ))
