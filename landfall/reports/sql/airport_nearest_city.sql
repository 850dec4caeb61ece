-- uses: measurements
WITH airports AS (
    SELECT DISTINCT
        ident,
        coordinates,
        regexp_full_match(coordinates || ',', '( *[+-]?(\d+\.?\d*|\.\d+) *,){2}') AS readable,
        try_cast(split_part(coordinates, ',', 2) AS DOUBLE) AS lat,
        try_cast(split_part(coordinates, ',', 1) AS DOUBLE) AS lon
    FROM airport_codes
),
sites AS (
    SELECT DISTINCT
        city,
        country,
        try_cast(latitude[:-2] AS DOUBLE) * if(latitude LIKE '%S', -1, 1) AS site_lat,
        try_cast(longitude[:-2] AS DOUBLE) * if(longitude LIKE '%W', -1, 1) AS site_lon
    FROM measurements
    WHERE city IS NOT NULL AND country IS NOT NULL
        AND regexp_full_match(latitude, '(\d+\.?\d*|\.\d+)[NS]') AND abs(site_lat) <= 90
        AND regexp_full_match(longitude, '(\d+\.?\d*|\.\d+)[EW]') AND abs(site_lon) <= 180
),
nearest AS (
    SELECT
        coordinates,
        city,
        country,
        2 * 6371 * asin(least(1, sqrt(
            pow(sin(radians(site_lat - lat) / 2), 2)
            + cos(radians(lat)) * cos(radians(site_lat)) * pow(sin(radians(site_lon - lon) / 2), 2)
        ))) AS distance_km
    FROM airports JOIN sites ON site_lat BETWEEN lat - 3 AND lat + 3
    WHERE readable AND abs(lat) <= 90 AND abs(lon) <= 180 AND distance_km <= 250
    QUALIFY row_number() OVER (
        PARTITION BY coordinates ORDER BY round(distance_km * 1000), country, city, distance_km
    ) = 1
)
SELECT ident, coordinates, city, country, distance_km
FROM airports LEFT JOIN nearest USING (coordinates)
