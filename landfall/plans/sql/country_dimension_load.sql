-- uses: arrivals, country_names, country_means
SELECT DISTINCT country_code, country_name, average_temperature
FROM arrivals
LEFT JOIN country_names USING (country_code)
LEFT JOIN country_means USING (country_name)
