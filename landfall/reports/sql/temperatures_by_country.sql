-- The values whose quartiles approx_temperature_quartiles estimates.
-- uses: measurements
SELECT country, list(average_temperature) AS temperatures FROM measurements GROUP BY country
