-- The temperature lines that decode cleanly.
-- uses: csv_lines, number_patterns
SELECT
    file_name,
    line_no,
    try_cast(fields[1] AS DATE) AS dt,
    nullif(try_cast(fields[2] AS DOUBLE), 'NaN') AS average_temperature,
    nullif(try_cast(fields[3] AS DOUBLE), 'NaN') AS average_temperature_uncertainty,
    nullif(fields[4], '') AS city,
    nullif(fields[5], '') AS country,
    nullif(fields[6], '') AS latitude,
    nullif(fields[7], '') AS longitude
FROM csv_lines
WHERE table_name = 'temperature_csv_lines' AND line_no <> 1 AND len(fields) = 7
    AND (fields[1] = '' OR regexp_full_match(fields[1], '\d{4}-\d\d-\d\d') AND year(dt) > 0)
    AND regexp_full_match(fields[2], (SELECT double_pattern FROM number_patterns))
    AND regexp_full_match(fields[3], (SELECT double_pattern FROM number_patterns))
