SELECT * EXCLUDE (iata_code), count(*) OVER same_airport AS listings
FROM airport_codes
WINDOW same_airport AS (PARTITION BY gps_code, local_code, name, iso_country)
QUALIFY row_number() OVER (
    same_airport
    ORDER BY ident, type, elevation_ft, continent, iso_region, municipality, coordinates
) = 1
