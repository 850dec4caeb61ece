WITH frequencies AS (
    SELECT column_name, value, count(value) AS times
    FROM (FROM airport_codes UNION ALL BY NAME SELECT NULL::VARCHAR AS ident)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT
    column_name,
    sum(times)::BIGINT AS n,
    count(value) AS distinct_values,
    first(value ORDER BY times DESC, value) AS top_value,
    max(times) AS top_count
FROM frequencies
GROUP BY ALL
