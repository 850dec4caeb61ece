-- One row per value of the four data sets, telling whether it is missing.
WITH flags AS (
    UNPIVOT (
        SELECT 'i94_arrivals' AS table_name, row_number() OVER () AS row_no,
            coalesce(typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan', false)
            OR COLUMNS(*) IS NULL
        FROM i94_arrivals
    ) ON COLUMNS(* EXCLUDE (table_name, row_no))
), other_flags AS (
    FROM (UNPIVOT (
        SELECT 'city_temperatures' AS table_name, row_number() OVER () AS row_no,
            coalesce(typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan', false)
            OR COLUMNS(*) IS NULL
        FROM city_temperatures
    ) ON COLUMNS(* EXCLUDE (table_name, row_no)))
    UNION ALL
    FROM (UNPIVOT (
        SELECT 'city_demographics' AS table_name, row_number() OVER () AS row_no,
            coalesce(typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan', false)
            OR COLUMNS(*) IS NULL
        FROM city_demographics
    ) ON COLUMNS(* EXCLUDE (table_name, row_no)))
    UNION ALL
    FROM (UNPIVOT (
        SELECT 'airport_codes' AS table_name, row_number() OVER () AS row_no, COLUMNS(*) IS NULL
        FROM airport_codes
    ) ON COLUMNS(* EXCLUDE (table_name, row_no)))
)
SELECT table_name, row_no, name AS column_name, value AS is_missing
FROM (FROM flags UNION ALL FROM other_flags)
