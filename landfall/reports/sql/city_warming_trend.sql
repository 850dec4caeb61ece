-- uses: city_readings
WITH months AS (
    SELECT city, country, year(dt)::INT AS year, month(dt), avg(average_temperature) AS mean
    FROM city_readings
    GROUP BY ALL
),
complete_years AS (
    SELECT city, country, year, avg(mean) AS temperature
    FROM months
    GROUP BY ALL
    HAVING count(*) = 12
)
SELECT
    city,
    country,
    count(*) AS years,
    min(year) AS first_year,
    max(year) AS last_year,
    100 * regr_slope(temperature, year) AS degrees_per_century
FROM complete_years
GROUP BY ALL
HAVING count(*) >= 2
