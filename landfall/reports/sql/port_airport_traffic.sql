WITH by_air AS (FROM i94_arrivals WHERE i94mode = 1 AND i94port IS NOT NULL),
airports AS (
    SELECT i94port, ident, name, iso_region
    FROM (SELECT DISTINCT i94port FROM by_air)
    JOIN airport_codes ON iso_country = 'US' AND i94port IN (iata_code, local_code)
    QUALIFY row_number() OVER (
        PARTITION BY i94port ORDER BY iata_code IS DISTINCT FROM i94port, ident, name, iso_region
    ) = 1
)
SELECT
    i94port AS port,
    ident AS airport_id,
    name AS airport_name,
    iso_region AS region,
    count(*) AS arrivals,
    count(*) FILTER ('US-' || i94addr = iso_region) AS same_state
FROM by_air LEFT JOIN airports USING (i94port)
GROUP BY ALL
