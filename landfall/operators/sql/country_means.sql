-- The mean reading per country.
-- uses: readings
SELECT country AS country_name, avg(average_temperature) AS average_temperature
FROM readings
GROUP BY ALL
