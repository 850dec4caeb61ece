-- uses: arrivals, homes, cities
SELECT
    cicid AS immigrant_id,
    visatype,
    arrival_date,
    country_code,
    country_name,
    average_temperature,
    i94addr AS state_code,
    (SELECT sum(population) FROM cities WHERE cities.state_code = i94addr)::BIGINT
        AS state_population
FROM arrivals LEFT JOIN homes USING (country_code)
