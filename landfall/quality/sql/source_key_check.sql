WITH keys AS (
    SELECT 'i94_arrivals' AS table_name, cicid IS NULL AS has_null,
        count(*) AS n, count(DISTINCT t) AS versions
    FROM i94_arrivals t GROUP BY cicid
    UNION ALL
    SELECT 'country_codes', code IS NULL, count(*), count(DISTINCT t)
    FROM country_codes t GROUP BY code
    UNION ALL
    SELECT 'city_temperatures', (dt || city || country) IS NULL, count(*), count(DISTINCT t)
    FROM city_temperatures t GROUP BY dt, city, country
    UNION ALL
    SELECT 'city_demographics', (city || state || state_code || race) IS NULL,
        count(*), count(DISTINCT t)
    FROM city_demographics t GROUP BY city, state, state_code, race
    UNION ALL
    SELECT 'airport_codes', (gps_code || local_code) IS NULL, count(*), count(DISTINCT t)
    FROM airport_codes t GROUP BY gps_code, local_code
)
SELECT
    table_name,
    coalesce(sum(n), 0)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (has_null), 0)::BIGINT AS null_key_rows,
    count(*) FILTER (NOT has_null) AS distinct_keys,
    count(*) FILTER (NOT has_null AND n > 1) AS repeated_keys,
    count(*) FILTER (NOT has_null AND versions > 1) AS conflicting_keys,
    null_key_rows = 0 AND repeated_keys = 0 AS passed
FROM unnest(
    ['i94_arrivals', 'country_codes', 'city_temperatures', 'city_demographics', 'airport_codes']
) sources (table_name)
LEFT JOIN keys USING (table_name)
GROUP BY table_name
