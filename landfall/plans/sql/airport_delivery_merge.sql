-- uses: delivered_airports
WITH stored AS (
    SELECT *
    FROM airport_codes
    WHERE ident IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ident
        ORDER BY type, name, elevation_ft, continent, iso_country, iso_region, municipality,
            gps_code, iata_code, local_code, coordinates
    ) = 1
),
delivered AS (
    SELECT * EXCLUDE (file_name, line_no)
    FROM delivered_airports
    WHERE ident IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ident ORDER BY file_name DESC, line_no DESC) = 1
),
changed AS (SELECT * FROM delivered EXCEPT SELECT * FROM stored)
SELECT *, if(ident IN (SELECT ident FROM stored), 'updated', 'inserted') AS action FROM changed
UNION ALL
SELECT *, 'kept' FROM stored WHERE ident NOT IN (SELECT ident FROM changed)
