-- uses: cities
SELECT
    city,
    state_code,
    population,
    count(DISTINCT ident) AS airports,
    count(DISTINCT ident) FILTER (type = 'large_airport') AS large_airports,
    population / nullif(count(DISTINCT ident), 0) AS people_per_airport
FROM cities
LEFT JOIN (FROM airport_codes WHERE type IS DISTINCT FROM 'closed')
    ON iso_region = 'US-' || state_code AND upper(trim(municipality, ' ')) = upper(trim(city, ' '))
GROUP BY city, state_code, population
