-- uses: delivered_airports
SELECT
    ident AS id,
    type,
    name,
    CASE WHEN regexp_full_match(elevation_ft, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *')
        THEN elevation_ft::DOUBLE END AS elevation_ft,
    continent,
    iso_country AS country,
    iso_region AS region,
    municipality,
    gps_code,
    local_code,
    coordinates
FROM delivered_airports
QUALIFY row_number() OVER (PARTITION BY gps_code, local_code ORDER BY file_name, line_no) = 1
