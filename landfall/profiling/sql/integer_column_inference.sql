-- uses: arrival_numbers
SELECT
    column_name,
    count(*) FILTER (NOT isnan(value)) AS n,
    count(*) FILTER (isnan(value)) AS nans,
    count(*) FILTER (NOT isnan(value) AND try_cast(value AS BIGINT) IS DISTINCT FROM value)
        AS not_whole,
    if(n > 0 AND not_whole = 0, 'bigint', 'double') AS inferred_type
FROM arrival_numbers
WHERE column_name NOT IN ('cicid', 'admnum')
GROUP BY column_name
