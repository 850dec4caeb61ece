-- The lowest measurement per date and city.
-- uses: measurements
SELECT dt, city, country, min(average_temperature) AS average_temperature
FROM measurements
GROUP BY ALL
